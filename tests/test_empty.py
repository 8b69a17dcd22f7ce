"""Every table-based job on empty tables: no error, no rows, and zero or null summaries."""

import pytest

from lineworks.plans import events, genealogy, landing, numbers, records, registry, scores, text, words
from tests.helpers import write_empty_tables

SUMMARIES = {"vocabulary_summary", "number_summary", "approx_distinct_words", "approx_distinct_lines", "approx_score_name_count"}
JOBS = [
    getattr(module, name)
    for module, names in [
        (words, "word_count merged_word_counts word_count_per_file word_file_frequency top_words word_length_histogram "
                "word_count_by_day line_tokens vocabulary_summary approx_distinct_words approx_top_words word_index file_keywords"),
        (events, "hourly_events event_rejects host_outages"),
        (records, "distinct_lines distinct_lines_per_file ranked_distinct_lines repeated_lines cross_file_lines "
                  "first_occurrence approx_distinct_lines"),
        (numbers, "load_numbers number_rejects ranked_sort number_value_counts number_summary range_shards "
                  "equal_count_shards number_quantiles approx_number_quantiles"),
        (scores, "load_scores score_rejects score_average score_summary score_average_ranked score_histogram "
                 "score_median score_outliers similar_names merged_score_partials approx_score_name_count"),
        (genealogy, "load_edges edge_drops grandparents distinct_grandparents grandchild_counts great_grandparents "
                    "ancestors self_ancestors family_components family_sizes sibling_counts parent_fan_out "
                    "family_generations edge_conflicts related_parents merged_genealogy"),
        (registry, "route_registry_lines factory_addresses factories_without_address factory_addresses_left "
                   "address_id_conflicts factories_per_address"),
        (landing, "current_listing late_files late_file_lines daily_landing_stats file_line_counts file_text_profile delivery_report"),
        (text, "text_lengths text_offsets sorted_lines"),
    ]
    for name in names.split()
]


@pytest.fixture(scope="module")
def empty_base(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    write_empty_tables(spark, base)
    return base


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_empty_tables(spark, empty_base, job):
    rows = job(spark, empty_base).collect()
    if job.__name__ in SUMMARIES:
        assert len(rows) == 1 and all(v in (0, 0.0, None) for v in rows[0])
    else:
        assert rows == []
