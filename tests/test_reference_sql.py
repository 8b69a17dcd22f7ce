"""Every job with reference SQL returns exactly the SQL's rows (as a multiset), at sf0.01 and on
the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from lineworks.plans import events, genealogy, landing, numbers, records, registry, scores, text, words
from tests.reference_rows import compare

CASES = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.merged_word_counts, words.WORD_COUNT_SQL),
    (words.word_count_per_file, words.WORD_COUNT_PER_FILE_SQL),
    (words.word_file_frequency, words.WORD_FILE_FREQUENCY_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.word_length_histogram, words.WORD_LENGTH_HISTOGRAM_SQL),
    (words.word_count_by_day, words.WORD_COUNT_BY_DAY_SQL),
    (words.line_tokens, words.LINE_TOKENS_SQL),
    (words.vocabulary_summary, words.VOCABULARY_SUMMARY_SQL),
    (words.export_tsv, words.EXPORT_TSV_SQL),
    (words.word_index, words.WORD_INDEX_SQL),
    (words.file_keywords, words.FILE_KEYWORDS_SQL),
    (events.hourly_events, events.HOURLY_EVENTS_SQL),
    (events.event_rejects, events.EVENT_REJECTS_SQL),
    (events.host_outages, events.HOST_OUTAGES_SQL),
    (records.distinct_lines, records.DISTINCT_LINES_SQL),
    (records.distinct_lines_per_file, records.DISTINCT_LINES_PER_FILE_SQL),
    (records.ranked_distinct_lines, records.RANKED_DISTINCT_LINES_SQL),
    (records.repeated_lines, records.REPEATED_LINES_SQL),
    (records.cross_file_lines, records.CROSS_FILE_LINES_SQL),
    (records.first_occurrence, records.FIRST_OCCURRENCE_SQL),
    (numbers.load_numbers, numbers.LOAD_NUMBERS_SQL),
    (numbers.number_rejects, numbers.NUMBER_REJECTS_SQL),
    (numbers.ranked_sort, numbers.RANKED_SORT_SQL),
    (numbers.number_value_counts, numbers.NUMBER_VALUE_COUNTS_SQL),
    (numbers.number_summary, numbers.NUMBER_SUMMARY_SQL),
    (numbers.range_shards, numbers.RANGE_SHARDS_SQL),
    (numbers.equal_count_shards, numbers.EQUAL_COUNT_SHARDS_SQL),
    (numbers.number_quantiles, numbers.NUMBER_QUANTILES_SQL),
    (scores.load_scores, scores.LOAD_SCORES_SQL),
    (scores.score_rejects, scores.SCORE_REJECTS_SQL),
    (scores.score_average, scores.SCORE_AVERAGE_SQL),
    (scores.score_summary, scores.SCORE_SUMMARY_SQL),
    (scores.score_average_ranked, scores.SCORE_AVERAGE_RANKED_SQL),
    (scores.score_histogram, scores.SCORE_HISTOGRAM_SQL),
    (scores.score_median, scores.SCORE_MEDIAN_SQL),
    (scores.score_outliers, scores.SCORE_OUTLIERS_SQL),
    (scores.similar_names, scores.SIMILAR_NAMES_SQL),
    (scores.merged_score_partials, scores.SCORE_AVERAGE_SQL),
    (genealogy.load_edges, genealogy.LOAD_EDGES_SQL),
    (genealogy.edge_drops, genealogy.EDGE_DROPS_SQL),
    (genealogy.grandparents, genealogy.GRANDPARENTS_SQL),
    (genealogy.distinct_grandparents, genealogy.DISTINCT_GRANDPARENTS_SQL),
    (genealogy.grandchild_counts, genealogy.GRANDCHILD_COUNTS_SQL),
    (genealogy.great_grandparents, genealogy.GREAT_GRANDPARENTS_SQL),
    (genealogy.ancestors, genealogy.ANCESTORS_SQL),
    (genealogy.self_ancestors, genealogy.SELF_ANCESTORS_SQL),
    (genealogy.sibling_counts, genealogy.SIBLING_COUNTS_SQL),
    (genealogy.family_generations, genealogy.FAMILY_GENERATIONS_SQL),
    (genealogy.edge_conflicts, genealogy.EDGE_CONFLICTS_SQL),
    (genealogy.related_parents, genealogy.RELATED_PARENTS_SQL),
    (genealogy.parent_fan_out, genealogy.PARENT_FAN_OUT_SQL),
    (registry.route_registry_lines, registry.ROUTE_REGISTRY_LINES_SQL),
    (registry.factory_addresses, registry.FACTORY_ADDRESSES_SQL),
    (registry.factories_without_address, registry.FACTORIES_WITHOUT_ADDRESS_SQL),
    (registry.factory_addresses_left, registry.FACTORY_ADDRESSES_LEFT_SQL),
    (registry.address_id_conflicts, registry.ADDRESS_ID_CONFLICTS_SQL),
    (registry.factories_per_address, registry.FACTORIES_PER_ADDRESS_SQL),
    (landing.current_listing, landing.CURRENT_LISTING_SQL),
    (landing.late_files, landing.LATE_FILES_SQL),
    (landing.daily_landing_stats, landing.DAILY_LANDING_STATS_SQL),
    (landing.late_file_lines, landing.LATE_FILE_LINES_SQL),
    (landing.file_line_counts, landing.FILE_LINE_COUNTS_SQL),
    (landing.delivery_report, landing.DELIVERY_REPORT_SQL),
    (landing.file_text_profile, landing.FILE_TEXT_PROFILE_SQL),
    (text.text_lengths, text.TEXT_LENGTHS_SQL),
    (text.text_offsets, text.TEXT_OFFSETS_SQL),
    (text.sorted_lines, text.SORTED_LINES_SQL),
]

IDS = [f"{job.__module__.rsplit('.', 1)[-1]}.{job.__name__}" for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_sf001(spark, sf001, job, sql):
    assert compare(job(spark, sf001), sql, sf001) is None


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_odd(spark, odd, job, sql):
    assert compare(job(spark, odd), sql, odd) is None
