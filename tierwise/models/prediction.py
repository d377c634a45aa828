"""Predict each customer's tier from the tiers of customers with similar purchasing behaviour.

The features are order count, typical quantity and typical price, all log-scaled. The feature space
is binned into nested grids, and each customer gets the most frequent tier in the finest enclosing
cell with enough labelled customers. This approximates a nearest-neighbour vote using only counts,
so it needs no pairwise comparisons, supports any number of tiers, and is deterministic.

Customers are assigned to folds by a hash of their id, and votes from their own fold are excluded.
This prevents label leakage, so accuracy on the labelled customers is out-of-fold accuracy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    lit,
    ln,
    max_by,
    min_by,
    posexplode,
    rint,
    sequence,
    shiftright,
    struct,
)

from tierwise.operators.lookup import lookup
from tierwise.session import cut_lineage

NUM_FOLDS = 10
MIN_VOTES = 12

_UNLABELLED_FOLD = NUM_FOLDS

# Cell widths at the finest level, doubled at each further level. Price is most predictive, so its bins are narrowest.
_ORDERS_WIDTH = 0.6
_QUANTITY_WIDTH = 0.25
_PRICE_WIDTH = 0.12
_GRID_LEVELS = 5
_CELL_COLUMNS = ("orders_cell", "quantity_cell", "price_cell")


def predict_tiers(clean_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each buyer's current ``tier`` and ``predicted_tier``, which is null only if no labels are available."""
    tiers = customers.select("customer_id", "tier")
    buyers = cut_lineage(
        _bin_buyer_features(clean_orders)
        .join(tiers, "customer_id", "left")
        .withColumn("fold", _fold_id())
    )
    # After this aggregation, data size depends on the grid rather than the number of buyers.
    cell_counts = cut_lineage(buyers.groupBy("cell", "fold", "tier").count())
    enclosing_cells = cell_counts.select(
        "*", posexplode(_enclosing_cell_ids()).alias("level", "area")
    )

    other_folds = explode(
        array_remove(sequence(lit(0), lit(_UNLABELLED_FOLD)), col("fold"))
    )
    out_of_fold_counts = enclosing_cells.filter("tier IS NOT NULL").select(
        "area", other_folds.alias("fold"), "tier", "count"
    )
    votes = out_of_fold_counts.groupBy("area", "fold", "tier").agg(
        F.sum("count").alias("votes")
    )
    top_tiers = votes.groupBy("area", "fold").agg(
        max_by("tier", struct("votes", "tier")).alias("winner"),
        F.sum("votes").alias("votes"),
    )

    candidates = (
        enclosing_cells.select("cell", "fold", "level", "area")
        .distinct()
        .join(top_tiers, ["area", "fold"])
    )
    eligible = candidates.filter(
        (col("votes") >= MIN_VOTES) | (col("level") == _GRID_LEVELS)
    )
    model = eligible.groupBy("cell", "fold").agg(
        min_by("winner", "level").alias("predicted_tier")
    )
    return lookup(buyers, model, ["cell", "fold"]).select(
        "customer_id", "tier", "predicted_tier"
    )


def _bin_buyer_features(clean_orders: DataFrame) -> DataFrame:
    """Assign each buyer to a ``cell`` of the finest grid."""
    coordinates = (
        ln(count("*")) / _ORDERS_WIDTH,
        _mean_log("quantity") / _QUANTITY_WIDTH,
        _mean_log("unit_price") / _PRICE_WIDTH,
    )
    cell = struct(
        [
            floor(coordinate).alias(name)
            for coordinate, name in zip(coordinates, _CELL_COLUMNS)
        ]
    )
    return clean_orders.groupBy("customer_id").agg(cell.alias("cell"))


def _fold_id() -> Column:
    """Return a buyer's fold. Unlabelled buyers cast no votes and get a separate fold, so they receive all votes."""
    return expr(
        f"if(tier IS NULL, {_UNLABELLED_FOLD}, int(pmod(xxhash64('fold', customer_id), {NUM_FOLDS})))"
    )


def _mean_log(column: str) -> Column:
    """Return the mean log of the positive values, or null if there are none.

    Logs are rounded to whole thousandths so that the sum does not depend on row order.
    """
    return avg(rint(ln(column) * 1000)) / 1000


def _enclosing_cell_ids() -> Column:
    """Return the ids of a cell and its enclosing cells, finest first. The last covers the whole feature space."""
    cell_ids = [
        concat_ws(
            "/",
            lit(level),
            array([shiftright(f"cell.{name}", level) for name in _CELL_COLUMNS]).cast(
                "string"
            ),
        )
        for level in range(_GRID_LEVELS)
    ]
    return array(*cell_ids, lit("everywhere"))
