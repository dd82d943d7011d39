"""Each job with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from pitpanel.plans import feature_jobs as J

from .compare import assert_same_rows

CASES = [
    (J.name_dictionary, J.NAME_DICTIONARY_SQL),
    (J.resolve_player_ids, J.RESOLVED_LINES_SQL),
    (J.ambiguous_review_queue, J.AMBIGUOUS_LINES_SQL),
    (J.unmatched_review_queue, J.UNMATCHED_LINES_SQL),
    (J.history_fetch_worklist, J.FETCH_WORKLIST_SQL),
    (J.numeric_coercion, J.NUMERIC_COLUMNS_SQL),
    (J.value_date_parsing, J.OBSERVATION_PARSING_SQL),
    (J.name_text_normalization, J.NAME_FORMS_SQL),
    (J.league_nation_codes, J.LEAGUE_NATION_SQL),
    (J.position_groups, J.POSITION_GROUP_SQL),
    (J.exposure_features, J.EXPOSURE_SQL),
    (J.per90_rates, J.PER90_SQL),
    (J.season_anchor_lookup, J.ANCHOR_LOOKUP_SQL),
    (J.relevant_value_observations, J.RELEVANT_OBSERVATIONS_SQL),
    (J.market_value_labels, J.MARKET_VALUE_LABELS_SQL),
    (J.label_status_summary, J.LABEL_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    """The same on the copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    assert_same_rows(job(spark, odd), odd, sql)
