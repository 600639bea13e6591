"""Every query that SQL can state, compared with DuckDB over the same tables."""

import pytest

from tests.oracle import assert_same, duck
from topicweave.plans import corpus, documents, news, points, uploads

CASES = [
    ("row_count", corpus.row_count, corpus.ROW_COUNT_SQL),
    ("value_counts", corpus.value_counts, corpus.ROWS_PER_SOURCE_SQL),
    ("project_columns", corpus.project_columns, corpus.PROJECTED_COLUMNS_SQL),
    ("cast_labels", corpus.cast_labels, corpus.NUMERIC_LABELS_SQL),
    ("filter_equals", corpus.filter_equals, corpus.LABEL_THREE_ROWS_SQL),
    ("filter_any_of", corpus.filter_any_of, corpus.LABEL_ONE_OR_TWO_ROWS_SQL),
    ("union_corpus", corpus.union_corpus, corpus.CORPUS_WITH_REQUESTS_SQL),
    ("latest_crawls", corpus.latest_crawls, corpus.LATEST_CRAWLS_SQL),
    ("sample_rows_keyed", corpus.sample_rows_keyed, corpus.KEYED_SAMPLE_SQL),
    ("sql_over_views", corpus.sql_over_views, corpus.ROWS_PER_LABEL_NAME_ORACLE_SQL),
    ("split_words", corpus.split_words, corpus.CORPUS_WORDS_SQL),
    ("word_count", corpus.word_count, corpus.WORD_COUNTS_SQL),
    ("sort_by_frequency", corpus.sort_by_frequency, corpus.TOP_100_WORDS_SQL),
    ("text_sink", corpus.text_sink, corpus.WORD_COUNT_LINES_SQL),
    ("csv_scan", corpus.csv_scan, corpus.CORPUS_AS_TEXT_SQL),
    ("csv_scan_typed", corpus.csv_scan_typed, corpus.CORPUS_TYPED_SQL),
    ("tag_coverage", documents.tag_coverage, documents.TAG_COVERAGE_SQL),
    ("filter_nonempty_array", documents.filter_nonempty_array, documents.TAGGED_DOCUMENTS_SQL),
    ("sort_by_array_element", documents.sort_by_array_element, documents.DOCUMENTS_BY_FIRST_SCORE_SQL),
    ("top_row", documents.top_row, documents.TOP_DOCUMENT_SQL),
    ("write_back_best", documents.write_back_best, documents.TOP_DOCUMENT_SQL),
    ("limit_rows", documents.limit_rows, documents.FIRST_20_BY_OID_SQL),
    ("array_element", documents.array_element, documents.SCORE_ELEMENTS_SQL),
    ("flatten_object_ids", documents.flatten_object_ids, documents.OBJECT_ID_KEYS_SQL),
    ("join_strings", documents.join_strings, documents.JOINED_TAGS_SQL),
    ("collection_scan", documents.collection_scan, documents.COLLECTION_SQL),
    ("encode_documents", documents.encode_documents, documents.ENCODED_DOCUMENTS_SQL),
    ("collection_append", documents.collection_append, documents.DOUBLED_COLLECTION_SQL),
    ("assign_ids", uploads.assign_ids, uploads.BATCH_TEXT_IDS_SQL),
    ("vector_to_array", points.vector_to_array, points.DENSE_VALUES_SQL),
    ("vector_element", points.vector_element, points.ELEMENTS_5_AND_4095_SQL),
    ("tokenize", news.tokenize, news.DOCUMENT_TOKENS_SQL),
    ("hashing_tf", news.hashing_tf, news.DOCUMENT_BUCKET_COUNTS_SQL),
    ("idf_fit", news.idf_fit, news.BUCKET_IDF_SQL),
    ("tfidf", news.tfidf, news.DOCUMENT_TFIDF_SQL),
    ("segment_corpus", news.segment_corpus, news.LONGEST_MATCH_WORDS_SQL),
    ("segment_index_mode", news.segment_index_mode, news.INDEX_MODE_WORDS_SQL),
    ("idf_save_load", news.idf_save_load, news.IDF_RELOADED_TFIDF_SQL),
    ("featurize_texts", news.featurize_texts, news.FEATURIZED_REQUESTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), duck(data_dir), sql)


UPLOAD_CASES = [
    ("parse_documents", uploads.parse_documents, uploads.PARSED_LINES_SQL),
    ("ingest_json_documents", uploads.ingest_json_documents, uploads.PARSED_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", UPLOAD_CASES, ids=[c[0] for c in UPLOAD_CASES])
def test_uploads_match_sql(spark, data_root, folder, name, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), duck(data_dir), sql)
