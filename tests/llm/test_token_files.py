import io
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpus import make_docs_df, edge_case_docs, random_text, read_docs
from watchstats.llm import queries
from watchstats.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from watchstats.llm.token_files import read_token_files, write_token_files
from watchstats.llm.tokenization import resolve_tokenizer_path

CONTENTS = {5: b"first" * 20, None: b"", -7: bytes(range(40))}


def vocabulary():
    return resolve_tokenizer_path(queries.TOKEN_FILE_VOCABULARY)


def encode_docs(docs):
    tokenizer = Tokenizer.from_file(vocabulary())
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    return [
        (doc[0], np.array([*encoding.ids, 2], "<u4").tobytes())
        for doc, encoding in zip(docs, encodings)
    ]


def make_small_token_file() -> bytes:
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for doc_id, content in CONTENTS.items():
        writer.add(doc_id, content)
    writer.finish()
    return stream.getvalue()


def read_all(data: bytes) -> dict:
    reader = FrameReader(io.BytesIO(data))
    return {
        doc_id: reader.read(frame_index)
        for frame_index, doc_id in enumerate(reader.doc_ids)
    }


def test_file_is_readable_by_standard_zstd_decompressor():
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(make_small_token_file(), read_across_frames=True)
        .read()
    )
    assert decompressed == b"".join(CONTENTS.values())
    assert read_all(make_small_token_file()) == CONTENTS


def test_corrupt_file_never_returns_wrong_content():
    data = make_small_token_file()
    for offset in range(len(data)):
        with pytest.raises(CorruptFileError):
            read_all(data[:offset])
        try:
            assert (
                read_all(data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :])
                == CONTENTS
            )
        except CorruptFileError:
            pass


def test_edge_case_documents_round_trip_in_doc_id_order(spark, tmp_path):
    docs = [
        *edge_case_docs(),
        *((i * 37 % 101, random_text(i, 30)) for i in range(101)),
    ]
    path = str(tmp_path / "a folder")
    write_token_files(
        make_docs_df(spark, docs), path, vocabulary(), end_id=2, tokens_per_file=500
    )
    rows = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)

    assert_same_rows([(row.doc_id, row.ids) for row in rows], encode_docs(docs))
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()
    assert len(list((tmp_path / "a folder/data").iterdir())) > 20
    with pytest.raises(FileExistsError):
        write_token_files(make_docs_df(spark, docs), path, vocabulary(), end_id=2)


def test_reads_only_requested_frames_from_committed_files(spark, tmp_path):
    docs = [(i, random_text(i, 30)) for i in range(64)]
    write_token_files(make_docs_df(spark, docs), str(tmp_path), vocabulary(), end_id=2)
    first_file = min((tmp_path / "data").iterdir())
    # Simulate a corrupt frame for the first document and a partial file left by a failed task.
    first_file.write_bytes(bytes(20) + first_file.read_bytes()[20:])
    (tmp_path / "data/00000000-000000-abandoned.zst").write_bytes(b"half a file")

    requested_df = read_token_files(spark, str(tmp_path), [63, 1, 1000]).select(
        "doc_id", "ids"
    )
    assert_same_rows(requested_df, encode_docs([docs[1], docs[63]]))
    with pytest.raises(PythonException, match="CorruptFileError"):
        read_token_files(spark, str(tmp_path), [0]).collect()


def test_token_file_contents_query_on_sample_data(spark, data_root):
    encoded_docs = encode_docs(sorted(read_docs(data_root / "sf0.001")))
    starts = np.cumsum([0, *(len(ids) // 4 for _, ids in encoded_docs)]).tolist()
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded_docs, starts)
    ]
    assert_same_rows(
        queries.token_file_contents(spark, str(data_root / "sf0.001")), expected
    )


def test_empty_input(spark, tmp_path):
    write_token_files(make_docs_df(spark, []), str(tmp_path), vocabulary(), end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
