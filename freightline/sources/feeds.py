"""Feed registry: the file shapes the library ingests.

A feed is a spreadsheet shape with its own worksheet and raw table. Carriers
are row values, never feeds. Adding a feed is one entry here, one row in the
feed registry table and one normalisation function.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    sheet: str            # worksheet to read; the first sheet when it is missing
    cost_key: str         # payload key of the source cost, for control totals
    tonnes_key: str | None  # payload key of the source weight; None when it repeats per line

    @property
    def raw_table(self) -> str:
        return f"raw_{self.feed}"

    @property
    def log_table(self) -> str:
        return f"{self.feed}_raw"


FEEDS: dict[str, FeedSpec] = {
    "rail": FeedSpec("rail", "FY26", "total_excl_cancellation", "tonnage_tops"),
    "road_uk": FeedSpec("road_uk", "Data", "purchase_cost", "order_weight_t"),
    "road_eu": FeedSpec("road_eu", "Data", "revenue_amount_gbp", None),
}

ALLOWED_FEEDS: tuple[str, ...] = tuple(FEEDS)
