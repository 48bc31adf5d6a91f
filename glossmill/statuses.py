"""Work item statuses and their transitions."""

from typing import NamedTuple

# The status values stored in the work queue.
WAITING_FOR_SCRAPING = "WAITING FOR SCRAPING"
WAITING_FOR_PROCESSING = "WAITING FOR PROCESSING"
WAITING_FOR_AI_PROCESSING = "WAITING FOR AI PROCESSING"
FINISHED = "FINISHED"
ERROR_WHILE_SCRAPING = "ERROR WHILE SCRAPING"
ERROR_WHILE_PROCESSING = "ERROR WHILE PROCESSING"
ERROR_WHILE_AI_PROCESSING = "ERROR WHILE AI PROCESSING"


class Stage(NamedTuple):
    """A pipeline stage's input status and the statuses it sets on success and on failure."""

    waiting: str
    done: str
    failed: str


SCRAPING = Stage(WAITING_FOR_SCRAPING, WAITING_FOR_PROCESSING, ERROR_WHILE_SCRAPING)
ENRICHING = Stage(
    WAITING_FOR_PROCESSING, WAITING_FOR_AI_PROCESSING, ERROR_WHILE_PROCESSING
)
SCORING = Stage(WAITING_FOR_AI_PROCESSING, FINISHED, ERROR_WHILE_AI_PROCESSING)

KNOWN_STATUSES = tuple(dict.fromkeys(SCRAPING + ENRICHING + SCORING))
