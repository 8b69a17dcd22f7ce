"""Physical plan checks: work stays in the JVM, filters and columns reach the scan, and global
numbering never runs in a single partition."""

from lineworks.plans import numbers, records, registry, scores, text, words


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, sf001):
    for df in [words.word_count(spark, sf001), scores.score_average(spark, sf001), registry.factory_addresses(spark, sf001),
               records.first_occurrence(spark, sf001), text.text_offsets(spark, sf001)]:
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_scan_prunes_columns(spark, sf001):
    p = plan(records.distinct_lines(spark, sf001))
    assert "ReadSchema: struct<line:string>" in p


def test_ranked_sort_has_no_single_partition_window(spark, sf001):
    df = numbers.ranked_sort(spark, sf001)
    p = plan(df)
    # A window or aggregate over the whole table would need the planner to gather it into one
    # partition; a deliberate small repartition of the expansion is sized by the row count.
    assert "SinglePartition, ENSURE_REQUIREMENTS" not in p
    assert "Window" in p and df.count() > 0


JOBS = [
    words.word_count, words.merged_word_counts, words.word_count_per_file, words.word_file_frequency, words.top_words,
    words.line_tokens, words.vocabulary_summary, words.approx_distinct_words, words.approx_top_words,
    words.word_length_histogram, records.distinct_lines, records.distinct_lines_per_file, records.repeated_lines,
    records.cross_file_lines, records.first_occurrence, records.approx_distinct_lines, numbers.load_numbers,
    numbers.number_rejects, numbers.number_value_counts, numbers.number_summary, numbers.range_shards,
    numbers.approx_number_quantiles, scores.load_scores, scores.score_rejects, scores.score_average, scores.score_summary,
    scores.score_histogram, scores.merged_score_partials, scores.score_median, scores.approx_score_name_count,
    registry.route_registry_lines, registry.factory_addresses, registry.factories_without_address,
    registry.factory_addresses_left, registry.address_id_conflicts, registry.factories_per_address, text.text_lengths,
    text.text_offsets,
]


def test_no_sort_aggregate_cartesian_or_python(spark, sf001):
    for job in JOBS:
        p = plan(job(spark, sf001))
        for bad in ("SortAggregate", "CartesianProduct", "EvalPython", "BroadcastNestedLoopJoin"):
            assert bad not in p, (job.__name__, bad)
