"""Dimensional modelling: first-seen rows, dense surrogate ids, lookups, the fact.

"First" always means smallest `row_seq`, so results do not depend on how the
input is partitioned or ordered. A dimension's members are found by a partial
aggregation, so a key holding a third of all rows still leaves each task one
buffer per key. Dense ids are numbered by stretches of `row_seq`, so no task
holds all members.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.calendar import day_name, is_weekend, month_name
from ordersight.functions.geo import geo_key
from ordersight.functions.numbers import round_half_even
from ordersight.functions.text import strip_white_space
from ordersight.operators.checks import union_all
from ordersight.operators.distribution import earlier
from ordersight.schemas import STAR_SCHEMAS
from ordersight.session import shared_folder, short_methods
from ordersight.sources.tables import stored

#: Positions in the export whose rows are numbered together.
STRETCH = 1_000_000

#: So many positions to leave out are sent to every executor, about 200 MB; with more, the rows are shuffled.
SENT_POSITIONS = 4_000_000


def dedupe_first(df: DataFrame, keys: Sequence[Column | str], order_by: str = "row_seq") -> DataFrame:
    """Keep the whole row with the smallest `order_by`, a unique column, for each key.

    Keys may be expressions (such as a stripped id); they are not added to the
    output. Nulls in keys group together. Only keys and positions are
    compared. The positions of later rows are stored, so that Spark knows
    their size, and these rows are then left out where the table is read.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    rows = df.select(*(k.alias(f"_k{i}") for i, k in enumerate(key_cols)), F.col(order_by).alias("_at"))
    firsts = rows.groupBy(*(F.col(f"_k{i}").alias(f"_f{i}") for i in range(len(key_cols))))
    firsts = firsts.agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    same = [F.col(f"_k{i}").eqNullSafe(F.col(f"_f{i}")) for i in range(len(key_cols))]
    later = stored(rows.join(firsts, same).where("_at > _first").select("_at"), "later-rows")
    return leave_out(df, later, order_by)


def leave_out(df: DataFrame, positions: DataFrame, order_by: str = "row_seq") -> DataFrame:
    """The rows whose `order_by` isn't among the stored positions `_at`; rows stay where they are if these are few enough."""
    if positions.count() <= SENT_POSITIONS:
        positions = F.broadcast(positions)
    return df.join(positions, F.col(order_by) == F.col("_at"), "left_anti")


def dedupe_orders(raw: DataFrame) -> DataFrame:
    """First export line of every order id, ids compared after stripping white space."""
    return dedupe_first(raw, [strip_white_space("ID")])


def leave_out_orders(lines: DataFrame, order_ids: DataFrame) -> DataFrame:
    """The export lines whose order id isn't in the one column of `order_ids`; only ids and positions are compared."""
    ids = order_ids.toDF("_held")
    known = lines.select(strip_white_space("ID").alias("_id"), F.col("row_seq").alias("_at"))
    known = known.join(ids, F.col("_id") == F.col("_held"), "left_semi")
    return leave_out(lines, stored(known.select("_at"), "known-rows"))


def sequence_ids(keys: DataFrame, order_col: str, id_col: str, within: str | None = None) -> DataFrame:
    """Number rows 1..N with no gaps in ascending order of a unique column of whole numbers.

    With `within`, rows are numbered apart for each value of that column. Rows
    are numbered in stretches of the order column, each of a bounded number of
    rows, and go on from the count of rows in earlier stretches. The keys are
    read twice, so they should be stored.
    """
    group = F.col(within) if within else F.lit(0)
    placed = keys.withColumns({"_group": group, "_stretch": F.floor(F.col(order_col) / STRETCH)})
    held = placed.groupBy("_group", "_stretch").agg(F.count(F.lit(1)).alias("_n"))
    held = held.select("_group", "_stretch", earlier("_n", "_stretch", ["_group"]).alias("_offset"))
    position = F.row_number().over(Window.partitionBy("_group", "_stretch").orderBy(order_col))
    numbered = placed.withColumn("_position", position).join(held, ["_group", "_stretch"])
    numbered = numbered.withColumn(id_col, (F.col("_offset") + F.col("_position")).cast("long"))
    return numbered.drop("_group", "_stretch", "_position", "_offset")


def row_seq_at(df: DataFrame, position: int) -> int | None:
    """The `row_seq` of the row at a position in file order, counted from 1; None if there is no such row."""
    rows = df.select("row_seq", F.floor(F.col("row_seq") / STRETCH).alias("_at"))
    held = rows.groupBy("_at").agg(F.count(F.lit(1)).alias("_n")).select("_at", "_n", earlier("_n", "_at").alias("_before"))
    stretch = held.where((F.col("_before") < position) & (F.col("_before") + F.col("_n") >= position)).first()
    if not stretch:
        return None
    place = F.row_number().over(Window.partitionBy("_at").orderBy("row_seq"))
    within = rows.where(F.col("_at") == stretch["_at"]).withColumn("_place", place)
    return within.where(F.col("_place") == position - stretch["_before"]).first()["row_seq"]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast to a star table's modelled schema."""
    schema = T.StructType.fromDDL(STAR_SCHEMAS[table])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- dimensions


@dataclass(frozen=True)
class Dimension:
    """The columns that tell a dimension's rows apart, those taken from the first order, and the id if it has one."""

    keys: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    id_column: str | None = None


DIMENSIONS = {
    "dim_courier": Dimension(("courier_id",), ("courier_age", "courier_rating", "vehicle_condition")),
    "dim_restaurant": Dimension(("restaurant_key",), ("restaurant_lat", "restaurant_lng"), "restaurant_id"),
    "dim_date": Dimension(("order_date",), (), "date_id"),
    "dim_location": Dimension(("city_type",), (), "location_id"),
    "dim_conditions": Dimension(("weather", "traffic"), (), "condition_id"),
}


def with_calendar(dates: DataFrame) -> DataFrame:
    """Add the columns that follow from `order_date`."""
    return dates.withColumns(
        {
            "day_of_week": day_name("order_date"),
            "is_weekend": is_weekend("order_date"),
            "month": month_name("order_date"),
            "year": F.year("order_date"),
        }
    )


def with_restaurant_key(cleaned: DataFrame) -> DataFrame:
    """Add `restaurant_key`: coordinates rounded to 4 decimals joined as text."""
    return cleaned.withColumn("restaurant_key", geo_key("restaurant_lat", "restaurant_lng"))


def _members(cleaned: DataFrame, names: Sequence[str]) -> tuple[DataFrame, dict[str, int]]:
    """Members of the named dimensions, found in one pass, and the `_set` that marks each dimension's."""
    chosen = {name: DIMENSIONS[name] for name in names}
    keys = [k for d in chosen.values() for k in d.keys]
    orders = with_restaurant_key(cleaned) if "restaurant_key" in keys else cleaned
    firsts = [F.min_by(a, "row_seq").alias(a) for d in chosen.values() for a in d.attributes]
    members = orders.groupingSets([list(d.keys) for d in chosen.values()], *keys)
    members = members.agg(F.grouping_id().alias("_set"), F.min("row_seq").alias("first_seen"), *firsts)
    return members, {name: sum(1 << i for i, k in enumerate(reversed(keys)) if k not in d.keys) for name, d in chosen.items()}


def _kept(members: DataFrame) -> DataFrame:
    shared_folder(members.sparkSession)
    with short_methods(members.sparkSession):
        return members.checkpoint(eager=True)


def _tables(members: DataFrame, sets: dict[str, int]) -> dict[str, DataFrame]:
    """Number the members of dimensions that have an id, and give each dimension its own table."""
    with_ids = [sets[name] for name in sets if DIMENSIONS[name].id_column]
    numbered = sequence_ids(members.where(F.col("_set").isin(with_ids)), "first_seen", "_id", "_set") if with_ids else members
    built = {}
    for name, at in sets.items():
        id_column = DIMENSIONS[name].id_column
        rows = (numbered.withColumnRenamed("_id", id_column) if id_column else members).where(F.col("_set") == at)
        built[name] = conform(with_calendar(rows) if name == "dim_date" else rows, name)
    return built


def build_dimensions(cleaned: DataFrame, names: Sequence[str] = tuple(DIMENSIONS)) -> dict[str, DataFrame]:
    """Dimensions of the star schema, keyed by table name.

    One pass finds the members of all of them, each with its first `row_seq`
    and that order's attributes, and one more numbers them. Null is a member
    like any other.
    """
    members, sets = _members(cleaned, names)
    return _tables(_kept(members) if any(DIMENSIONS[name].id_column for name in names) else members, sets)


def new_members(cleaned: DataFrame, held: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows that stored dimensions lack for these orders, their ids going on from the largest stored.

    The orders' members are found first, in one pass, and only these are
    compared with the stored ones.
    """
    members, sets = _members(cleaned, list(held))
    members, missing = _kept(members), []
    for name, at in sets.items():
        keys = DIMENSIONS[name].keys
        known = held[name].select(*(F.col(k).alias(f"_d_{k}") for k in keys))
        same = [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in keys]
        missing.append(members.where(F.col("_set") == at).join(known, same, "left_anti"))
    new = _tables(_kept(union_all(missing)), sets)
    for name in new:
        if id_column := DIMENSIONS[name].id_column:
            largest = held[name].agg(F.max(id_column)).first()[0] or 0
            new[name] = new[name].withColumn(id_column, F.col(id_column) + F.lit(largest))
    return new


# ---------------------------------------------------------------- lookups and fact


def lookup_keys(df: DataFrame, dim: DataFrame, on: Sequence[str], id_col: str) -> DataFrame:
    """Left many-to-one join adding a dimension id; null keys match null keys.

    Catalyst broadcasts the dimension when its size is below the broadcast
    threshold and otherwise plans a shuffle join, with AQE splitting skewed keys.
    """
    right = dim.select(*[F.col(k).alias(f"_d_{k}") for k in on], F.col(id_col))
    cond = None
    for k in on:
        eq = F.col(k).eqNullSafe(F.col(f"_d_{k}"))
        cond = eq if cond is None else cond & eq
    return df.join(right, cond, "left").drop(*[f"_d_{k}" for k in on])


def fact_orders(cleaned: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per cleaned order with four surrogate keys and its measures.

    Minutes are rounded half to even to whole minutes (42.5 gives 42).
    Restaurants, which can be too many to send to every executor, are looked
    up last, when ids have taken the place of the other dimensions' texts.
    """
    keyed = lookup_keys(cleaned, dims["dim_date"], ["order_date"], "date_id")
    keyed = lookup_keys(keyed, dims["dim_location"], ["city_type"], "location_id")
    keyed = lookup_keys(keyed, dims["dim_conditions"], ["weather", "traffic"], "condition_id")
    keyed = lookup_keys(with_restaurant_key(keyed), dims["dim_restaurant"], ["restaurant_key"], "restaurant_id")
    keyed = keyed.withColumn("delivery_minutes", round_half_even("delivery_minutes", 0))
    return conform(keyed, "fact_orders")
