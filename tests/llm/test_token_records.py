import struct
import zlib
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    reference_token_ids,
    with_conflicting_columns,
)
from tierwise.llm.token_records import read_records, write_records
from tierwise.llm.tokens import Encoding, unpacked, vocabulary_file

VOCABULARY = "word_bpe_49k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(Random(16), 30_000),
    *(f"text number {n}" for n in range(50)),
]
ROWS = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(TEXTS)]


@pytest.fixture
def encoding():
    return Encoding(vocabulary_file(VOCABULARY), end_id=1)


def assert_records_match_rows(records) -> None:
    expected, offset = [], 0
    for (doc_id, _), token_ids in zip(
        ROWS, reference_token_ids(VOCABULARY, [text for _, text in ROWS])
    ):
        expected.append((offset, doc_id, token_ids))
        offset += len(token_ids)
    assert (
        sorted(
            (row.start, row.doc_id, unpacked(row.ids, row.n_tokens).tolist())
            for row in records
        )
        == expected
    )


def test_round_trip_in_order_and_shuffled(spark, tmp_path, encoding, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = str(tmp_path / "100% odd name")
    write_records(
        with_conflicting_columns(make_documents_df(spark, ROWS)), output_dir, encoding
    )
    in_order, shuffled = (
        read_records(spark, output_dir, seed).collect() for seed in (None, 1)
    )
    assert_records_match_rows(in_order)
    assert shuffled != in_order == sorted(shuffled, key=lambda row: row.start)
    with pytest.raises(AnalysisException):
        write_records(make_documents_df(spark, ROWS), output_dir, encoding)


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    class FailOnceEncoding(Encoding):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("The executor is lost.")
            return super().encode(texts)

    write_records(
        make_documents_df(spark, ROWS),
        str(tmp_path),
        FailOnceEncoding(vocabulary_file(VOCABULARY), end_id=1),
    )
    assert (
        len(list(tmp_path.glob("*.records")))
        == 2 * spark.read.parquet(str(tmp_path / "manifest")).count()
    )
    assert_records_match_rows(read_records(spark, str(tmp_path)).collect())


def test_writes_expected_binary_format_and_detects_corruption(
    spark, tmp_path, encoding
):
    def masked_crc32(data):
        crc = zlib.crc32(data)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)

    write_records(make_documents_df(spark, [(7, "")]), str(tmp_path), encoding)
    (records_path,), (index_path,) = tmp_path.glob("*.records"), tmp_path.glob(
        "*.index"
    )
    length = struct.pack("<Q", 12)
    payload = struct.pack("<q?BH", 7, True, 2, 1)
    frame = length + masked_crc32(length) + payload + masked_crc32(payload)
    assert (records_path.read_bytes(), index_path.read_bytes()) == (
        frame,
        struct.pack("<4Q", 0, 0, 28, 1),
    )

    # Simulate corruption: a wrong length, a wrong token ID, and a truncated file.
    for corrupted_frame in (
        b"\x0d" + frame[1:],
        frame[:22] + b"\x02" + frame[23:],
        frame[:-1],
    ):
        records_path.write_bytes(corrupted_frame)
        with pytest.raises(PythonException, match="CorruptRecord"):
            read_records(spark, str(tmp_path)).collect()


def test_empty_corpus(spark, tmp_path, encoding):
    write_records(make_documents_df(spark, []), str(tmp_path), encoding)
    assert read_records(spark, str(tmp_path)).count() == 0
