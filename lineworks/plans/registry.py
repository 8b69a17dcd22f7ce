"""Factory and address registry jobs over a mixed feed of 'factory id' and 'id address' lines.

Both line tables are read as one bag: content, not the source, decides a line's side. Lines
containing 'factoryname' or 'address' (headers, and any data that mentions them) are dropped;
the rest split like genealogy lines into exactly two fields a and b. When a holds a character
outside 0-9 the line is a factory record (factory a, address id b); otherwise it is an address
record (id a, address b). Ids compare as strings, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.text import field_split
from lineworks.operators.joins import lookup_join
from lineworks.operators.parse import drop_lines_containing, parse_pairs, route_records
from lineworks.sources.sinks import tsv_sink
from lineworks.sources.tables import raw_lines, unique_lines
from lineworks.plans import sql_views as views

FEEDS = ("factory_lines", "address_lines")
DROP_MARKERS = ("factoryname", "address")


def feed(spark: SparkSession, base: str) -> DataFrame:
    """Both tables' lines as one bag, copies included (routing deduplicates its output)."""
    return raw_lines(spark, base, FEEDS[0]).unionByName(raw_lines(spark, base, FEEDS[1]))


def route_lines(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept lines of a mixed feed as ``keep`` columns, ``side``, ``address_id`` and ``name``."""
    kept = drop_lines_containing(df, "line", DROP_MARKERS)
    pairs = parse_pairs(kept, "line", ("a", "b"), list(keep))
    return route_records(pairs, "a", "b", list(keep)).withColumnRenamed("key", "address_id")


def is_routed(line: Column) -> Column:
    """True for the lines that ``route_lines`` keeps."""
    marked = [line.contains(m) for m in DROP_MARKERS]
    return F.coalesce(~marked[0] & ~marked[1] & (F.size(field_split(line)) == 2), F.lit(False))


def route_feed(df: DataFrame) -> DataFrame:
    """Kept lines as ``file_id``, ``offset``, ``side``, ``address_id``, ``name``, each place once."""
    return unique_lines(route_lines(df, ("file_id", "offset")))


def route_registry_lines(spark: SparkSession, base: str) -> DataFrame:
    return route_feed(feed(spark, base)).select("file_id", "offset", "side", "address_id", "name")


def _sides(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    routed = route_feed(feed(spark, base))
    factories = routed.filter(F.col("side") == "left").select(F.col("name").alias("factory"), "address_id")
    addresses = routed.filter(F.col("side") == "right").select("address_id", F.col("name").alias("address"))
    return factories, addresses


def factory_addresses(spark: SparkSession, base: str) -> DataFrame:
    """``factory``, ``address`` for every pair of records with equal ids (many to many)."""
    factories, addresses = _sides(spark, base)
    return lookup_join(factories, addresses, "address_id").select("factory", "address")


def run_factory_addresses(spark: SparkSession, base: str, out: str) -> DataFrame:
    result = factory_addresses(spark, base)
    tsv_sink(result, out, ["factory", "address"])
    return result


def factories_without_address(spark: SparkSession, base: str) -> DataFrame:
    """``factory``, ``address_id`` of factory records whose id matches no address record."""
    factories, addresses = _sides(spark, base)
    return factories.join(addresses.select("address_id"), "address_id", "left_anti").select("factory", "address_id")


def factory_addresses_left(spark: SparkSession, base: str) -> DataFrame:
    """``factory``, ``address_id``, ``address``: every match, plus one null-address row per
    factory record that has none."""
    factories, addresses = _sides(spark, base)
    return lookup_join(factories, addresses, "address_id", "left").select("factory", "address_id", "address")


def address_id_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """``address_id``, ``names``: ids given two or more distinct names, names in byte order.

    Names are made distinct per id by an aggregate first; only ids with a conflict gather
    their (few) distinct names into an array.
    """
    _, addresses = _sides(spark, base)
    named = addresses.select("address_id", "address").distinct()
    conflicted = named.groupBy("address_id").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") >= 2)
    return (
        named.join(conflicted.select("address_id"), "address_id", "left_semi")
        .groupBy("address_id")
        .agg(F.array_sort(F.collect_list("address")).alias("names"))
    )


def factories_per_address(spark: SparkSession, base: str) -> DataFrame:
    """``address_id``, ``factories``: factory records per id that has an address record (0 if none).

    Factory records are counted per id before the join (map-side combined), so a hot id
    reaches the join as one row.
    """
    factories, addresses = _sides(spark, base)
    ids = addresses.select("address_id").distinct()
    per_id = factories.groupBy("address_id").agg(F.count(F.lit(1)).alias("factories"))
    return ids.join(per_id, "address_id", "left").select("address_id", F.coalesce("factories", F.lit(0)).alias("factories"))


# Reference SQL (DuckDB): what the jobs above return, stated over the raw tables.

ROUTE_REGISTRY_LINES_SQL = views.ROUTED

FACTORY_ADDRESSES_SQL = f"SELECT factory, address FROM ({views.FACTORIES}) JOIN ({views.ADDRESSES}) USING (address_id)"

FACTORIES_WITHOUT_ADDRESS_SQL = f"SELECT factory, address_id FROM ({views.FACTORIES}) f WHERE address_id NOT IN (SELECT address_id FROM ({views.ADDRESSES}))"

FACTORY_ADDRESSES_LEFT_SQL = f"SELECT factory, address_id, address FROM ({views.FACTORIES}) LEFT JOIN ({views.ADDRESSES}) USING (address_id)"

ADDRESS_ID_CONFLICTS_SQL = (
    f"SELECT address_id, list_sort(list(DISTINCT address)) AS names FROM ({views.ADDRESSES}) GROUP BY address_id HAVING count(DISTINCT address) >= 2"
)

FACTORIES_PER_ADDRESS_SQL = (
    f"SELECT a.address_id, (SELECT count(*) FROM ({views.FACTORIES}) f WHERE f.address_id = a.address_id)::BIGINT AS factories "
    f"FROM (SELECT DISTINCT address_id FROM ({views.ADDRESSES})) a"
)
