"""pricewatch: competitor price monitoring for printed seals, stickers and
multi-sticker sheets, built on the Spark DataFrame and SQL APIs.

The package turns captured option pages and price responses into coded price
rows, publishes verified table snapshots, and reports day-over-day price
changes, in batch or through Structured Streaming.

Layout:
    sources/    readers with explicit schemas, HTML option extraction,
                keyed-JSON snapshot and notification parsing
    functions/  Column helpers: integer reading, form encoding, code tables
    operators/  DataFrame -> DataFrame steps (grids, combinations,
                quarantine, normalization, history analytics)
    plans/      whole jobs that chain operators and write their outputs
    streaming/  Structured Streaming versions of the loaders and monitors
"""

__all__ = ["queries"]
