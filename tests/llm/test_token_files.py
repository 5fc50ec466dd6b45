import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    random_text,
    load_vocabulary,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.errors import MissingDataError, SettingsError
from tillhouse.llm.flat_files import new_file
from tillhouse.llm.queries import BYTE_VOCABULARY
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_store import (
    read_token_store,
    stored_doc_ids,
    write_token_store,
)

END_OF_TEXT = 50256


def test_shards_match_reference_tokenizer_in_doc_id_order(spark, tmp_path):
    vocab_path, tokenizer = load_vocabulary(BYTE_VOCABULARY)
    rows = [
        (None, "no id"),
        (-7, None),
        (0, ""),
        (1, "Hey! !"),
        (2, "a"),
        (2, "b"),
        (2, "b"),
        (3, random_text(0, 50_000)),
    ]
    rows += [(10**12 + number, random_text(number, number)) for number in range(60)]
    store_dir = tmp_path / "a store"
    index_df = write_token_store(
        with_conflicting_columns(documents(spark, rows)),
        str(store_dir),
        vocab_path,
        end_id=0,
    )

    expected, token_stream = [], []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, len(token_stream), len(ids), ids))
        token_stream += ids
    assert collect_sorted_rows(read_token_store(spark, str(store_dir))) == expected
    packed = collect_sorted_rows(
        read_token_store(spark, str(store_dir), packed=True), "start", "ids"
    )
    assert b"".join(ids for _, ids in packed) == np.array(token_stream, "<u4").tobytes()

    shards = sorted(store_dir.glob("*.tokens"))
    assert len(shards) == index_df.count() > 4
    assert (
        np.concatenate([np.memmap(shard, "<u2", "r") for shard in shards]).tolist()
        == token_stream
    )
    lengths = [
        np.diff(np.fromfile(shard.with_suffix(".offsets"), "<u8")) for shard in shards
    ]
    assert np.concatenate(lengths).tolist() == [row[2] for row in expected]


def test_large_token_ids_are_stored_in_four_bytes(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    write_token_store(
        documents(spark, [(1, "!")]),
        store_dir,
        load_vocabulary(BYTE_VOCABULARY)[0],
        end_id=70_000,
    )
    assert collect_sorted_rows(read_token_store(spark, store_dir)) == [
        (1, 0, 2, [0, 70_000])
    ]
    assert collect_sorted_rows(
        count_tokens(spark, store_dir, 70_000, id_bytes=4), "n_tokens"
    ) == [(1,)]


def test_empty_existing_and_incomplete_stores(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    vocab_path = load_vocabulary(BYTE_VOCABULARY)[0]
    with pytest.raises(MissingDataError):
        read_token_store(spark, str(tmp_path))
    write_token_store(documents(spark, []), store_dir, vocab_path, end_id=0)
    assert (
        read_token_store(spark, store_dir).collect()
        == count_tokens(spark, store_dir, 0).collect()
        == []
    )
    with pytest.raises(SettingsError, match="new folder"):
        write_token_store(documents(spark, []), store_dir, vocab_path, end_id=0)


def test_failed_write_preserves_existing_file(tmp_path):
    target = tmp_path / "shard.tokens"
    with new_file(str(target)) as stream:
        stream.write(b"whole")
    with pytest.raises(OSError), new_file(str(target)) as stream:
        stream.write(b"ha")
        raise OSError("executor lost")
    assert list(tmp_path.iterdir()) == [target] and target.read_bytes() == b"whole"


@pytest.mark.parametrize("block_tokens", [1, 7, 10_000])
def test_token_counts_are_independent_of_block_size(spark, tmp_path, block_tokens):
    lengths_by_shard = {
        "a": [0, 0, 5, 6, 6, 200, 0, 13, 1],
        "b": [3, 40],
        "c": [],
        "d": [25],
    }
    expected = []
    for name, lengths in lengths_by_shard.items():
        ids, is_truncated = [], name in "bd"
        for doc_no, length in enumerate(lengths):
            expected.append(
                (
                    name,
                    doc_no,
                    len(ids),
                    length,
                    not is_truncated or doc_no < len(lengths) - 1,
                )
            )
            # Both bytes of the end-of-text ID also occur in the other token IDs and must not cause a false match.
            ids += [(0x0900, 0x0100)[position % 2] for position in range(length)] + [9]
        np.array(ids[:-1] if is_truncated else ids, "<u2").tofile(
            tmp_path / f"{name}.tokens"
        )
    actual = collect_sorted_rows(
        count_tokens(spark, str(tmp_path), 9, block_tokens=block_tokens)
    )
    assert [(path.rpartition("/")[2][0], *rest) for path, *rest in actual] == expected


def test_file_truncated_mid_token_raises(spark, tmp_path):
    (tmp_path / "a.tokens").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends in the middle"):
        count_tokens(spark, str(tmp_path), 0)


def test_edge_case_token_counts_match_reference_tokenizer(spark, tmp_path):
    (vocab_path, tokenizer), store_dir = load_vocabulary(BYTE_VOCABULARY), str(
        tmp_path / "a store"
    )
    tokenizer.encode_special_tokens = True
    rows = [
        (None, "x"),
        (1, None),
        (2, ""),
        (3, "no <|endoftext|> here"),
        (4, "a b"),
        (4, "a b"),
        (5, random_text(1, 9000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    write_token_store(
        docs, store_dir, vocab_path, END_OF_TEXT, by_doc_id=False, specials_as_text=True
    )
    scanned_df = count_tokens(spark, store_dir, END_OF_TEXT, block_tokens=1000)
    counts_df = scanned_df.join(stored_doc_ids(spark, store_dir), ["path", "doc_no"])
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == expected
