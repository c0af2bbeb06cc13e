import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, left, lit
from tokenizers import Tokenizer

from kerbwatch.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
    shortest_pack_first,
)
from kerbwatch.llm.tokenizing import with_token_ids
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
)
from tests.support import rows


def unpack_token_ids(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    rng = random.Random(19)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [*"ab1.,'s  \n\té×\u00a0\u2003\x85日😀\x00"]
    fragments += ["'ll", " the", "<|endoftext|>", "...", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)]
    tokenizer = Tokenizer.from_file(path)
    for text, token_ids in rows(
        with_token_ids(make_documents(spark, texts), path, 7), "text", "token_ids"
    ):
        assert unpack_token_ids(token_ids) == tokenizer.encode(
            text, add_special_tokens=False
        ).ids + [7]


@pytest.mark.parametrize("seed", range(20))
def test_patterns_pack_each_chunk_once_within_capacity(seed):
    rng = random.Random(seed)
    histogram = {
        rng.randint(1, 64): rng.choice([1, 3, 50, 10**12]) for _ in range(seed * 3)
    }
    packed_counts = Counter()
    for pattern in (patterns := shortest_pack_first(histogram, 64)):
        assert (
            0
            < pattern.used
            == sum(length * num_chunks for length, num_chunks in pattern.runs)
            <= 64
        )
        packed_counts.update(
            {length: num_chunks * pattern.count for length, num_chunks in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_packing_fills_shortest_sequence_first_and_combines_short_chunks():
    assert [(p.runs, p.count) for p in shortest_pack_first({8: 1, 6: 2, 2: 1}, 10)] == [
        (((8, 1),), 1),
        (((6, 1), (2, 1)), 1),
        (((6, 1),), 1),
    ]
    assert sum(pattern.count for pattern in shortest_pack_first({3: 3000}, 10)) == 1000


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_file):
    docs = make_edge_case_documents(spark).withColumn("opening", left("text", lit(60)))
    packed_df = pack_chunks(
        split_into_chunks(with_token_ids(docs, tokenizer_file, 1), 32), 32
    )
    assert "text" not in packed_df.columns
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 32, 70_000).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    restored, lengths = defaultdict(list), Counter()
    for chunk in packed_df.orderBy("start").collect():
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in sequence.offsets and all(
            chunk[name] == name for name in CONFLICTING_COLUMNS
        )
        chunk_tokens = unpack_token_ids(sequence.token_ids)[chunk.offset :][
            : chunk.length
        ]
        restored[chunk.doc_id, chunk.opening, chunk.source] += chunk_tokens
        lengths[chunk.sequence_id] += chunk.length

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = defaultdict(list)
    for doc_id, text, source in EDGE_CASE_ROWS:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, text and text[:60], source] += token_ids + [1]
    assert restored == expected
    for seq_id, sequence in sequences.items():
        assert unpack_token_ids(sequence.token_ids)[lengths[seq_id] :] == [70_000] * (
            32 - lengths[seq_id]
        )


def test_pack_chunks_rejects_invalid_lengths_and_handles_empty_input(spark):
    lengths_df = spark.range(5).select(col("id").alias("length"))
    with pytest.raises(ValueError, match="from 1 to 3"):
        pack_chunks(lengths_df, 3)
    assert pack_chunks(lengths_df.filter("length > 9"), 3).isEmpty()
