"""Configuration options for a load."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from tallydock.catalog import Feed
from tallydock.operators.replacements import Replacement
from tallydock.sources.landing import Landing


@dataclass(frozen=True)
class LoadOptions:
    """Load settings. By default, no checks are waived, loads with a final outcome are skipped, and stopped loads resume.

    Attributes:
        waive: Checks whose failures are recorded but do not fail the load. Loads that previously failed one are retried.
        feed_waivers: Also waive the checks listed in each feed's definition.
        date_period: Relax the date check for all feeds to this period, such as month.
        replacements: Character replacements applied to raw lines before parsing, per feed and site.
        retry: Retry every failed load from the stage where it failed.
        force: Rerun all stages of all loads, including successful ones.
        take_over: Treat in-progress runs as stopped.
        verify: Read back the typed rows and verify their counts before publishing. Also verify compactions.
        run_folders: Write each run of a new typed table to its own folder. This creates at least one file per delivery.
        on_stage: Callback invoked with the id of the next stage, after staging and before publishing.
    """

    waive: Sequence[str] = ()
    feed_waivers: bool = False
    date_period: str | None = None
    replacements: Sequence[Replacement] = ()
    retry: bool = False
    force: bool = False
    take_over: bool = False
    verify: bool = False
    on_stage: Callable[[int], None] | None = None
    run_folders: bool = False

    def applied_to(self, landing: Landing) -> Landing:
        """Return the landing area with the configured waivers, date period and replacements applied."""
        adjusted = landing.redefine(self._adjust)
        return (
            adjusted.with_replacements(self.replacements)
            if self.replacements
            else adjusted
        )

    def _adjust(self, feed: Feed) -> Feed:
        waivers = (*self.waive, *(feed.waived_checks if self.feed_waivers else ()))
        return replace(
            feed,
            waived_checks=waivers,
            date_period=self.date_period or feed.date_period,
        )


DEFAULT_OPTIONS = LoadOptions()
