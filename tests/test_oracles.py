"""Queries that SQL can state, compared with DuckDB running that SQL over the same tables."""

import pytest

from featureflow.plans import corpus, features, store
from tests.helpers import assert_same, duck

CASES = {
    "label_from_path": (corpus.label_from_path, corpus.LABEL_FROM_PATH_SQL),
    "label_and_name": (corpus.label_and_name, corpus.LABEL_AND_NAME_SQL),
    "normalise_label": (corpus.normalise_label, corpus.NORMALISE_LABEL_SQL),
    "split_from_path": (corpus.split_from_path, corpus.SPLIT_FROM_PATH_SQL),
    "filter_file_names": (corpus.filter_file_names, corpus.FILTER_FILE_NAMES_SQL),
    "distinct_labels": (corpus.distinct_labels, corpus.DISTINCT_LABELS_SQL),
    "files_by_label": (corpus.files_by_label, corpus.FILES_BY_LABEL_SQL),
    "class_balance": (corpus.class_balance, corpus.CLASS_BALANCE_SQL),
    "preview": (corpus.preview, corpus.PREVIEW_SQL),
    "list_files": (corpus.list_files, corpus.LIST_FILES_SQL),
    "object_key": (corpus.object_key, corpus.OBJECT_KEY_SQL),
    "missing_keys": (corpus.missing_keys, corpus.MISSING_KEYS_SQL),
    "verify_published_files": (corpus.verify_published_files, corpus.VERIFY_PUBLISHED_FILES_SQL),
    "restrict_to_labels": (corpus.restrict_to_labels, corpus.RESTRICT_TO_LABELS_SQL),
    "project_result_columns": (corpus.project_result_columns, corpus.PROJECT_RESULT_COLUMNS_SQL),
    "current_file_versions": (corpus.current_file_versions, corpus.CURRENT_FILE_VERSIONS_SQL),
    "duplicate_content": (corpus.duplicate_content, corpus.DUPLICATE_CONTENT_SQL),
    "orphan_features": (features.orphan_features, features.ORPHAN_FEATURES_SQL),
    "store_usage": (store.store_usage, store.STORE_USAGE_SQL),
    "decode_event_keys": (store.decode_event_keys, store.DECODE_EVENT_KEYS_SQL),
    "dedupe_store_events": (store.dedupe_store_events, store.DEDUPE_STORE_EVENTS_SQL),
    "late_store_events": (store.late_store_events, store.LATE_STORE_EVENTS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, tables):
    from tests.conftest import DATA_ROOT

    data_dir = f"{DATA_ROOT}/{tables}"
    query, sql = CASES[name]
    got = query(spark, data_dir).toPandas()
    expected = duck(data_dir).execute(sql).df()
    assert_same(got, expected, digits=5)


def test_class_feature_centroids_brute_force(spark, sf001):
    import numpy as np

    current = features.current_feature_rows(spark, sf001).select("model_id", "label", "features").collect()
    groups = {}
    for r in current:
        groups.setdefault((r.model_id, r.label), []).append(np.asarray(r.features, dtype=np.float64))
    got = features.class_feature_centroids(spark, sf001).collect()
    assert groups and len(got) == sum(len(v[0]) for v in groups.values())
    for r in got:
        m = np.vstack(groups[(r.model_id, r.label)])[:, r.dim]
        assert r.files == len(m)
        assert np.isclose(r.mean, m.mean(), rtol=1e-9, atol=1e-12)
        assert (r.stddev is None) if len(m) == 1 else np.isclose(r.stddev, m.std(ddof=1), rtol=1e-9, atol=1e-12)
