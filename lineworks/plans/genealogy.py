"""Genealogy jobs over 'child parent' lines: edge loads, grandparents and deeper paths,
ancestors, cycles, families, siblings and fan-out.

Edge parsing drops trailing U+0020 spaces and splits on every single space; a line is kept
when it gives exactly two fields and the first is not exactly 'child' (the header word, which
also drops any edge whose child is literally named so). Fields may be empty and tabs are
ordinary characters; names compare byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.text import caseless_key, field_split
from lineworks.operators import graph
from lineworks.operators.joins import path_counts, two_hop_join, weighted_edges
from lineworks.operators.parse import drop_header_rows, parse_pairs
from lineworks.session import scratch_path
from lineworks.sources.sinks import tsv_sink_header, write_table
from lineworks.sources.tables import raw_lines, unique_lines
from lineworks.plans import sql_views as views

EDGES = "edge_lines"
ARCHIVE_EDGES = "archive_edge_lines"
HEADER_CHILD = "child"


def _edge_lines(spark: SparkSession, base: str) -> DataFrame:
    return raw_lines(spark, base, EDGES)


def parse_edges(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept edge lines as ``child`` and ``parent`` (plus ``keep`` columns)."""
    return drop_header_rows(parse_pairs(df, "line", ("child", "parent"), keep), "child", HEADER_CHILD)


def load_edges(spark: SparkSession, base: str) -> DataFrame:
    """``file_id``, ``offset``, ``child``, ``parent`` for every kept line."""
    return unique_lines(parse_edges(_edge_lines(spark, base), ("file_id", "offset")))


def is_edge(line: Column) -> Column:
    """True for the lines that ``parse_edges`` keeps."""
    f = field_split(line)
    return F.coalesce((F.size(f) == 2) & (F.get(f, 0) != HEADER_CHILD), F.lit(False))


def edge_drops(spark: SparkSession, base: str) -> DataFrame:
    """``file_id``, ``offset``, ``line`` for every line the edge parser does not keep."""
    return unique_lines(_edge_lines(spark, base).filter(~is_edge(F.col("line"))).select("file_id", "offset", "line"))


def run_load_edges(spark: SparkSession, base: str, table: str) -> None:
    write_table(load_edges(spark, base), table)


def edges(spark: SparkSession, base: str) -> DataFrame:
    """Kept edges, one per kept line place: ``child``, ``parent``."""
    return load_edges(spark, base).select("child", "parent")


def grandparents(spark: SparkSession, base: str) -> DataFrame:
    """One row per two-edge path: ``grandchild``, ``grandparent`` (duplicates kept)."""
    return two_hop_join(edges(spark, base))


def run_grandparents(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Writes 'grandchild TAB grandparent' lines after one header line."""
    result = grandparents(spark, base)
    tsv_sink_header(result, out, ["grandchild", "grandparent"])
    return result


def distinct_grandparents(spark: SparkSession, base: str) -> DataFrame:
    """``grandchild``, ``grandparent``, ``paths``: each distinct pair with its two-edge path count.

    Edges are first reduced to distinct edges with multiplicities, so the join never sees
    repeated lines and path counts are products of multiplicities.
    """
    w = weighted_edges(edges(spark, base))
    first = w.select(F.col("child").alias("grandchild"), F.col("parent").alias("mid"), F.col("k").alias("k1"))
    return path_counts(first, w, "grandchild", "mid", "k1", "grandchild", "grandparent")


def grandchild_counts(spark: SparkSession, base: str) -> DataFrame:
    """``grandparent``, ``grandchildren``: distinct persons two edges below each grandparent."""
    return distinct_grandparents(spark, base).groupBy("grandparent").agg(F.count(F.lit(1)).alias("grandchildren"))


def great_grandparents(spark: SparkSession, base: str) -> DataFrame:
    """``descendant``, ``ancestor``, ``paths``: distinct pairs three edges apart, with path counts."""
    w = weighted_edges(edges(spark, base))
    two = distinct_grandparents(spark, base)
    return path_counts(two, w, "grandchild", "grandparent", "paths", "descendant", "ancestor")


def ancestors(spark: SparkSession, base: str) -> DataFrame:
    """``person``, ``ancestor``, ``generations``: full ancestor sets at shortest distance."""
    return graph.ancestors(edges(spark, base))


def self_ancestors(spark: SparkSession, base: str) -> DataFrame:
    """``person``, ``cycle``: persons on a cycle or self-loop with the shortest cycle length."""
    return graph.self_ancestors(edges(spark, base))


def family_components(spark: SparkSession, base: str) -> DataFrame:
    """``person``, ``family``: connected families, each labelled by its smallest name."""
    return graph.components(edges(spark, base))


def family_sizes(spark: SparkSession, base: str) -> DataFrame:
    """``family``, ``persons``: the size of every family of ``family_components``."""
    return family_components(spark, base).groupBy("family").agg(F.count(F.lit(1)).alias("persons"))


def sibling_counts(spark: SparkSession, base: str) -> DataFrame:
    """``child``, ``siblings``: exact counts of distinct persons sharing a parent."""
    return graph.sibling_counts(edges(spark, base))


def family_generations(spark: SparkSession, base: str) -> DataFrame:
    """``person``, ``generation``: parents always have a lower one than their children; null on and below cycles."""
    return graph.generations(edges(spark, base))


def stated_edges(spark: SparkSession, base: str) -> DataFrame:
    """``child``, ``parent``, ``lines``, ``archive_lines``: distinct edges of both archives and how many lines of each state them."""
    own = load_edges(spark, base).select("child", "parent", F.lit(1).alias("own"), F.lit(0).alias("archive"))
    archive = unique_lines(parse_edges(raw_lines(spark, base, ARCHIVE_EDGES), ("file_id", "offset"))).select("child", "parent", F.lit(0).alias("own"), F.lit(1).alias("archive"))
    return own.unionByName(archive).groupBy("child", "parent").agg(F.sum("own").alias("lines"), F.sum("archive").alias("archive_lines"))


def edge_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """``child``, ``parent``, ``lines``, ``archive_lines`` for children with more than two distinct parents in both archives together."""
    stated = stated_edges(spark, base)
    torn = stated.groupBy("child").agg(F.count(F.lit(1)).alias("parents")).filter("parents > 2").select("child")
    return stated.join(torn, "child", "left_semi").select("child", "parent", "lines", "archive_lines")


def related_parents(spark: SparkSession, base: str) -> DataFrame:
    """``child``, ``ancestor``, ``edges``: children whose parents are related, with the nearest ancestor these share."""
    return graph.related_parents(edges(spark, base))


def merge_spellings(stated: DataFrame) -> DataFrame:
    """Edges between persons from edges between spellings: ``child``, ``parent``, ``lines``, ``archive_lines``.

    Spellings that ``caseless_key`` makes equal are one person, shown by the spelling that most lines
    use as child or parent (on a tie the first by its bytes). Keys are worked out once per distinct
    spelling, and only spellings that have to change are joined back to the edges.
    """
    names = stated.select(F.explode(F.array("child", "parent")).alias("name"), (F.col("lines") + F.col("archive_lines")).alias("uses"))
    names = names.groupBy("name").agg(F.sum("uses").alias("uses")).withColumn("key", caseless_key("name"))
    shown = names.groupBy("key").agg(F.min(F.struct(-F.col("uses"), "name")).alias("top"), F.count(F.lit(1)).alias("spellings")).filter("spellings > 1")
    changed = names.join(shown, "key").select("name", F.col("top.name").alias("shown")).filter("name <> shown")
    for end in ("child", "parent"):
        stated = stated.join(changed.withColumnRenamed("name", end), end, "left").withColumn(end, F.coalesce("shown", end)).drop("shown")
    return stated.groupBy("child", "parent").agg(F.sum("lines").alias("lines"), F.sum("archive_lines").alias("archive_lines"))


def run_merged_genealogy(spark: SparkSession, base: str, table: str) -> None:
    """Writes the edges of both archives, with one spelling per person, as a Parquet table."""
    write_table(merge_spellings(stated_edges(spark, base)), table)


def merged_genealogy(spark: SparkSession, base: str) -> DataFrame:
    """The table of ``run_merged_genealogy``, written to the session's scratch folder and read back."""
    table = scratch_path(spark, "merged-genealogy")
    run_merged_genealogy(spark, base, table)
    return spark.read.parquet(table)


def parent_fan_out(spark: SparkSession, base: str) -> DataFrame:
    """``person``, ``children``, ``parents``: distinct children and parents of every person."""
    e = graph.distinct_edges(edges(spark, base))
    kids = e.groupBy(F.col("parent").alias("person")).agg(F.count(F.lit(1)).alias("children"))
    pars = e.groupBy(F.col("child").alias("person")).agg(F.count(F.lit(1)).alias("parents"))
    return kids.join(pars, "person", "full").select(
        "person", F.coalesce("children", F.lit(0)).alias("children"), F.coalesce("parents", F.lit(0)).alias("parents")
    )


# Reference SQL (DuckDB): what the jobs above return, stated over the raw tables.

LOAD_EDGES_SQL = views.EDGES

EDGE_DROPS_SQL = f"SELECT file_id, \"offset\", line FROM ({views.EDGE_FIELDS}) WHERE NOT (len(f) = 2 AND f[1] <> 'child')"

GRANDPARENTS_SQL = f"SELECT a.child AS grandchild, b.parent AS grandparent FROM ({views.EDGES}) a JOIN ({views.EDGES}) b ON a.parent = b.child"

DISTINCT_GRANDPARENTS_SQL = f"SELECT grandchild, grandparent, count(*)::BIGINT AS paths FROM ({GRANDPARENTS_SQL}) GROUP BY ALL"

GRANDCHILD_COUNTS_SQL = f"SELECT grandparent, count(DISTINCT grandchild)::BIGINT AS grandchildren FROM ({GRANDPARENTS_SQL}) GROUP BY grandparent"

GREAT_GRANDPARENTS_SQL = (
    f"SELECT a.child AS descendant, c.parent AS ancestor, count(*)::BIGINT AS paths FROM ({views.EDGES}) a "
    f"JOIN ({views.EDGES}) b ON a.parent = b.child JOIN ({views.EDGES}) c ON b.parent = c.child GROUP BY ALL"
)

PARENT_FAN_OUT_SQL = (
    f"WITH e AS (SELECT DISTINCT child, parent FROM ({views.EDGES})), p AS (SELECT child AS person FROM e UNION SELECT parent FROM e) "
    "SELECT person, (SELECT count(*) FROM e WHERE e.parent = p.person)::BIGINT AS children, "
    "(SELECT count(*) FROM e WHERE e.child = p.person)::BIGINT AS parents FROM p"
)

SIBLING_COUNTS_SQL = (
    f"WITH e AS (SELECT DISTINCT child, parent FROM ({views.EDGES})) "
    "SELECT a.child, count(DISTINCT b.child) FILTER (WHERE b.child <> a.child)::BIGINT AS siblings "
    "FROM e a JOIN e b ON a.parent = b.parent GROUP BY a.child"
)

ANCESTORS_SQL = (
    f"WITH RECURSIVE e AS (SELECT DISTINCT child, parent FROM ({views.EDGES})), "
    "walk(person, ancestor, generations) USING KEY (person, ancestor) AS ("
    "SELECT child, parent, 1 FROM e UNION "
    "SELECT w.person, e.parent, w.generations + 1 FROM walk w JOIN e ON w.ancestor = e.child "
    "LEFT JOIN recurring.walk r ON r.person = w.person AND r.ancestor = e.parent WHERE r.person IS NULL) "
    "SELECT person, ancestor, min(generations)::INTEGER AS generations FROM walk GROUP BY ALL"
)

SELF_ANCESTORS_SQL = f"SELECT person, generations AS cycle FROM ({ANCESTORS_SQL}) WHERE person = ancestor"

# Persons are settled along all paths from those without parents; whoever has a cycle above is left out.
FAMILY_GENERATIONS_SQL = (
    f"WITH RECURSIVE e AS (SELECT DISTINCT child, parent FROM ({views.EDGES})), p AS (SELECT child AS person FROM e UNION SELECT parent FROM e), "
    f"above AS MATERIALIZED ({ANCESTORS_SQL}), "
    "cyclic AS (SELECT person FROM above WHERE person = ancestor), "
    "lost AS (SELECT person FROM cyclic UNION SELECT person FROM above WHERE ancestor IN (SELECT person FROM cyclic)), "
    "walk(person, generation) AS (SELECT person, 1 FROM p WHERE person NOT IN (SELECT child FROM e) "
    "UNION SELECT e.child, w.generation + 1 FROM walk w JOIN e ON e.parent = w.person WHERE e.child NOT IN (SELECT person FROM lost)) "
    "SELECT p.person, max(w.generation)::INTEGER AS generation FROM p LEFT JOIN walk w USING (person) GROUP BY p.person"
)

EDGE_CONFLICTS_SQL = (
    f"WITH s AS (SELECT child, parent, 1 AS own FROM ({views.EDGES}) UNION ALL SELECT child, parent, 0 FROM ({views.ARCHIVE_EDGES})) "
    "SELECT child, parent, sum(own)::BIGINT AS lines, sum(1 - own)::BIGINT AS archive_lines FROM s "
    "WHERE child IN (SELECT child FROM s GROUP BY child HAVING count(DISTINCT parent) > 2) GROUP BY ALL"
)

# A parent is 0 edges from itself; a way round a cycle back to itself doesn't count.
RELATED_PARENTS_SQL = (
    f"WITH e AS (SELECT DISTINCT child, parent FROM ({views.EDGES})), "
    f"up AS (SELECT * FROM ({ANCESTORS_SQL}) WHERE person <> ancestor UNION ALL SELECT DISTINCT parent, parent, 0 FROM e), "
    "near AS (SELECT e.child, up.ancestor, list_sort(list(up.generations)) AS d FROM e JOIN up ON up.person = e.parent GROUP BY ALL) "
    "SELECT child, ancestor, (d[1] + d[2])::INTEGER AS edges FROM near WHERE len(d) > 1 "
    "QUALIFY row_number() OVER (PARTITION BY child ORDER BY d[1] + d[2], ancestor) = 1"
)
