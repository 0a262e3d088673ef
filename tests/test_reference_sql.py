"""Each job with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import pytest

from clickcast.plans import encoding as E, history as H, interests as I, preparation as P, sessions as V
from clickcast.streaming import jobs as J
from oracle import compare

CASES = {
    "normalize_os": (P.normalize_os, P.NORMALIZE_OS_SQL),
    "collapse_windows": (P.collapse_windows, P.COLLAPSE_WINDOWS_SQL),
    "fill_null_scalars": (P.fill_null_scalars, P.FILL_NULL_SCALARS_SQL),
    "bool_to_int": (P.bool_to_int, P.BOOL_TO_INT_SQL),
    "format_size_text": (P.format_size_text, P.FORMAT_SIZE_TEXT_SQL),
    "select_model_input": (P.select_model_input, P.SELECT_MODEL_INPUT_SQL),
    "record_count": (P.record_count, P.RECORD_COUNT_SQL),
    "train_test_split": (P.train_test_split, P.TRAIN_TEST_SPLIT_SQL),
    "split_sizes": (P.split_sizes, P.SPLIT_SIZES_SQL),
    "label_balance": (P.label_balance, P.LABEL_BALANCE_SQL),
    "click_rate_by_os": (P.click_rate_by_os, P.CLICK_RATE_BY_OS_SQL),
    "dedupe_impressions": (H.dedupe_impressions, H.DEDUPE_IMPRESSIONS_SQL),
    "dedupe_impression_stream": (J.dedupe_impression_stream, H.DEDUPE_IMPRESSIONS_SQL),
    "user_sessions": (V.user_sessions, V.USER_SESSIONS_SQL),
    "daily_click_rate": (H.daily_click_rate, H.DAILY_CLICK_RATE_SQL),
    "click_history_features": (H.click_history_features, H.CLICK_HISTORY_FEATURES_SQL),
    "split_interest_tokens": (I.split_interest_tokens, I.SPLIT_INTEREST_TOKENS_SQL),
    "decode_interest_tokens": (I.decode_interest_tokens, I.DECODE_INTEREST_TOKENS_SQL),
    "distinct_interest_tags": (I.distinct_interest_tags, I.DISTINCT_INTEREST_TAGS_SQL),
    "interest_indicators": (I.interest_indicators, I.INTEREST_INDICATORS_SQL),
    "interest_tag_counts": (I.interest_tag_counts, I.INTEREST_TAG_COUNTS_SQL),
    "click_rate_by_interest": (I.click_rate_by_interest, I.CLICK_RATE_BY_INTEREST_SQL),
    "top_interest_tags": (I.top_interest_tags, I.TOP_INTEREST_TAGS_SQL),
    "load_interest_taxonomy": (I.load_interest_taxonomy, I.LOAD_INTEREST_TAXONOMY_SQL),
    "taxonomy_conflicts": (I.taxonomy_conflicts, I.TAXONOMY_CONFLICTS_SQL),
    "feature_width": (I.feature_width, I.FEATURE_WIDTH_SQL),
    "category_dictionary": (E.category_dictionary, E.CATEGORY_DICTIONARY_SQL),
    "index_categorical_columns": (E.index_categorical_columns, E.INDEX_CATEGORICAL_COLUMNS_SQL),
    "index_os": (E.index_os, E.INDEX_OS_SQL),
    "category_cardinality": (E.category_cardinality, E.CATEGORY_CARDINALITY_SQL),
    "click_rate_by_category": (E.click_rate_by_category, E.CLICK_RATE_BY_CATEGORY_SQL),
    "featurize_impressions": (E.featurize_impressions, E.FEATURIZE_IMPRESSIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    job, sql = CASES[name]
    only_ours, only_theirs = compare(job(spark, small_dir), small_dir, sql)
    assert not only_ours and not only_theirs, (list(only_ours)[:3], list(only_theirs)[:3])


@pytest.mark.parametrize("name", ["featurize_impressions", "category_dictionary", "distinct_interest_tags", "dedupe_impressions", "dedupe_impression_stream", "user_sessions", "click_history_features"])
def test_matches_reference_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.exists(os.path.join(odd, "impressions.parquet")):
        pytest.skip("no odd tables next to the scale folders")
    job, sql = CASES[name]
    only_ours, only_theirs = compare(job(spark, odd), odd, sql)
    assert not only_ours and not only_theirs
