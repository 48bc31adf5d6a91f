"""Deployment-level configuration passed to the jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteConfig:
    """The only host that lists may be scraped from, and the prefix for their file names."""

    allowed_host: str
    file_prefix: str = "vocab"


@dataclass(frozen=True)
class ScoringConfig:
    """Settings for word difficulty scoring.

    ``easy_cluster`` selects the centroid labeled EASY: the one with the ``"highest"`` coordinate
    sum or the one with the ``"lowest"`` (short words that resemble their translation). ``tune``
    cross-validates the maximum iteration count of new models. ``report_silhouette`` records the
    silhouette score of every scored file.
    """

    easy_cluster: str = "highest"
    tune: bool = False
    report_silhouette: bool = False
