"""SQL views shared by the jobs' reference SQL (DuckDB dialect, over tables registered under
their names). Each job module states its own result as SQL built from these views; tests run
both and compare the rows."""

# One row per line place: copies of a place agree in every column.
PLACES = "SELECT DISTINCT file_id, \"offset\", line FROM {t}"

# Words: maximal runs of characters other than space, tab, LF, CR and form feed.
WORDS = "unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+'))"

# Valid 32-bit integers: optional sign, ASCII digits, in range.
INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST({c} AS BIGINT)::INTEGER END"

PROSE = PLACES.format(t="prose_lines")

RECORDS = PLACES.format(t="record_lines")

NUMBERS = f"SELECT file_id, \"offset\", line, {INT.format(c='line')} AS value FROM ({PLACES.format(t='number_lines')})"

TOKS = "regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')"

SCORES = (
    f"SELECT file_id, \"offset\", line, t[1] AS name, {INT.format(c='t[2]')} AS score "
    f"FROM (SELECT *, {TOKS} AS t FROM ({PLACES.format(t='score_lines')}))"
)

VALID_SCORES = f"SELECT * FROM ({SCORES}) WHERE score IS NOT NULL"

EDGE_FIELDS = f"SELECT file_id, \"offset\", line, string_split(rtrim(line, ' '), ' ') AS f FROM ({PLACES.format(t='edge_lines')})"

EDGES = f"SELECT file_id, \"offset\", f[1] AS child, f[2] AS parent FROM ({EDGE_FIELDS}) WHERE len(f) = 2 AND f[1] <> 'child'"

ARCHIVE_EDGES = EDGES.replace("edge_lines", "archive_edge_lines")

FEED = (
    f"SELECT file_id, \"offset\", string_split(rtrim(line, ' '), ' ') AS f FROM "
    f"(SELECT * FROM ({PLACES.format(t='factory_lines')}) UNION ALL SELECT * FROM ({PLACES.format(t='address_lines')})) "
    "WHERE NOT contains(line, 'factoryname') AND NOT contains(line, 'address')"
)

ROUTED = (
    "SELECT file_id, \"offset\", CASE WHEN regexp_matches(f[1], '[^0-9]') THEN 'left' ELSE 'right' END AS side, "
    "CASE WHEN regexp_matches(f[1], '[^0-9]') THEN f[2] ELSE f[1] END AS address_id, "
    "CASE WHEN regexp_matches(f[1], '[^0-9]') THEN f[1] ELSE f[2] END AS name "
    f"FROM ({FEED}) WHERE len(f) = 2"
)

FACTORIES = f"SELECT name AS factory, address_id FROM ({ROUTED}) WHERE side = 'left'"

ADDRESSES = f"SELECT address_id, name AS address FROM ({ROUTED}) WHERE side = 'right'"

LISTING = "SELECT DISTINCT * FROM landed_files"

ALL_LINES = " UNION ALL ".join(
    f"SELECT '{ds}' AS dataset, * FROM ({PLACES.format(t=t)})"
    for ds, t in [("prose", "prose_lines"), ("records", "record_lines"), ("numbers", "number_lines"), ("scores", "score_lines"),
                  ("edges", "edge_lines"), ("factories", "factory_lines"), ("addresses", "address_lines")]
)

SUPPLEMENTARY = "len(regexp_extract_all({c}, '[\\x{{10000}}-\\x{{10FFFF}}]'))"
