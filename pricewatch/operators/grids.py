"""Price grids: ``tbody.body[quantity][lead_days] = cell``.

A response body is decoded once, by the Arrow parser in ``sources.grid_json``: a
chain of built-in JSON functions would read a body again for every level of the grid,
and would lose the type of its values.  The cells of a response are built as an array
inside its own row: classifying and validating a grid needs no shuffle, and only
accepted cells are ever exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from pricewatch.sources.grid_json import PARSED, parse_batches

WRAPPED_PRODUCTS = ["sticker", "multi"]


def parse_grids(responses: DataFrame) -> DataFrame:
    """Replaces the body of each response by json_ok, grid_kind, n_quantities, keys_ok
    and cells (typed, validated).  Expects the line's product beside it."""
    rest = [f for f in responses.schema.fields if f.name != "body"]
    schema = T.StructType(rest + [T.StructField(n, from_arrow_type(t)) for n, t in PARSED.items()])
    return responses.mapInArrow(parse_batches(tuple(WRAPPED_PRODUCTS)), schema)


def response_grid_summary(responses: DataFrame) -> DataFrame:
    """Per response: json_ok, grid_kind, n_quantities, n_cells (object cells)."""
    parsed = parse_grids(responses.select("response_id", "body", F.lit(None).cast("string").alias("product")))
    return parsed.select("response_id", "json_ok", "grid_kind", "n_quantities",
                         F.size(F.filter("cells", lambda c: c["is_obj"])).alias("n_cells"))


FLAT_SEAL = ["response_id", "qty_key", "lead_key", "q_pos", "l_pos", "s_id", "price", "price2", "irokazu_id"]
FLAT_WRAPPED = ["response_id", "qty_key", "lead_key", "q_pos", "l_pos", "has_one", "s_id", "t_id", "price",
                "price2", "tax", "tax2"]


def flatten_seal(parsed: DataFrame) -> DataFrame:
    """One row per object cell of seal and seal_fixed grids (status 200)."""
    return (parsed.filter(F.col("product").isin("seal", "seal_fixed") & (F.col("status") == 200)
                          & (F.col("grid_kind") == "object"))
            .select("response_id", F.explode(F.filter("cells", lambda c: c["is_obj"])).alias("c"))
            .select("response_id", "c.*")
            .select(*FLAT_SEAL))


def flatten_wrapped(parsed: DataFrame) -> DataFrame:
    """One row per (quantity, lead) pair of sticker and multi grids; the leaf
    fields come from the object under key "1" (null when has_one is false)."""
    return (parsed.filter(F.col("product").isin(*WRAPPED_PRODUCTS) & (F.col("status") == 200)
                          & (F.col("grid_kind") == "object"))
            .select("response_id", F.explode("cells").alias("c"))
            .select("response_id", "c.*")
            .select(*FLAT_WRAPPED))


def cast_integers(parsed: DataFrame) -> DataFrame:
    """Grid keys and prices read as integers for every flattened cell."""
    seal = (parsed.filter(F.col("product").isin("seal", "seal_fixed") & (F.col("status") == 200)
                          & (F.col("grid_kind") == "object"))
            .select("response_id", F.explode(F.filter("cells", lambda c: c["is_obj"])).alias("c")))
    wrapped = (parsed.filter(F.col("product").isin(*WRAPPED_PRODUCTS) & (F.col("status") == 200)
                             & (F.col("grid_kind") == "object"))
               .select("response_id", F.explode("cells").alias("c")))
    return (seal.unionByName(wrapped)
            .select("response_id", F.col("c.qty_key").alias("qty_key"), F.col("c.lead_key").alias("lead_key"),
                    F.col("c.set").alias("set"), F.col("c.day").alias("day"),
                    F.col("c.price_n").alias("price"), F.col("c.price2_n").alias("price2"),
                    (F.col("c.set").isNotNull() & F.col("c.day").isNotNull() & F.col("c.price_n").isNotNull())
                    .alias("valid")))


