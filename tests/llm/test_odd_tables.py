"""Every corpus query on empty tables, and on a table with missing values, repeated texts, a very
long text and further columns whose names the operators use themselves."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlens.llm.line_quality import line_quality
from reviewlens.llm.merkle_manifest import manifest_proofs
from reviewlens.llm.mixing import mix_by_words
from reviewlens.llm.near_duplicates import near_duplicates
from reviewlens.llm.page_text import page_texts
from reviewlens.llm.piece_tokens import piece_token_digests
from reviewlens.llm.repeated_passages import repeated_passages
from reviewlens.llm.secret_ledger import secret_spans
from reviewlens.llm.site_quality import document_quality
from reviewlens.llm.spot_signatures import document_fingerprints
from reviewlens.llm.token_files import token_file_index
from reviewlens.llm.toxicity import toxicity
from reviewlens.llm.vector_codes import vector_codes
from reviewlens.session import load

OF_DOCUMENTS = [
    line_quality,
    document_quality,
    mix_by_words,
    toxicity,
    document_fingerprints,
    near_duplicates,
    piece_token_digests,
    secret_spans,
    token_file_index,
    manifest_proofs,
    repeated_passages,
]
CLASHING = ["n_words", "size", "kept", "root", "key", "content", "start", "score", "row", "n"]


@pytest.fixture(scope="module")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def empty_tables(spark, small_tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "pages", "embeddings", "labels"):
        load(spark, small_tables, name).where("false").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def odd_tables(spark, small_tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    load(spark, small_tables, "labels").write.parquet(f"{folder}/labels.parquet")
    given = load(spark, small_tables, "documents")
    texts = [None, "", " \n\t", "one", "the same text of eight words stands here", "the same text of eight words stands here", "a long text, with words. " * 40_000]
    rows = spark.createDataFrame([(i + 1, text) for i, text in enumerate(texts)], "doc_id long, text string")
    rows = rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in given.schema])
    further = {name: F.lit("clash") for name in CLASHING if name not in given.columns}
    rows.withColumns(further).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("query", [*OF_DOCUMENTS, page_texts, vector_codes], ids=lambda q: q.__name__)
def test_empty_tables_give_empty_results(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize("query", OF_DOCUMENTS, ids=lambda q: q.__name__)
def test_odd_rows_have_one_result_each(spark, odd_tables, query):
    assert sorted(r.doc_id for r in query(spark, odd_tables).collect()) == list(range(1, 8))
