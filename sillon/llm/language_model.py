"""Train an unpruned n-gram language model on a corpus and score documents with it.

The model is a directory of files that tasks write and memory-map: vocabulary partitions and trie
shards (``ngram_trie``). A larger corpus produces more files, not larger ones. N-grams are sharded
by their first word. To limit skew, frequent first words are salted using the second word.

A task memory-maps the whole vocabulary, or the whole trie, only if it fits in ``mapped_bytes``.
Otherwise words and n-grams are shuffled by target file (``lookups``), with the same results.

Text is split on ASCII whitespace, A-Z is lowercased, and a boundary token is appended. That token
also serves as the context of a text's first word. A null text has only the boundary token.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, inline, lit, pmod

from sillon.llm import ngram_trie
from sillon.llm.arrays import (
    group_indices,
    tokenize_lowercase,
    run_start_mask,
    splitmix64,
    rebatch_by_text_size,
)
from sillon.llm.expressions import select_id_and_bytes
from sillon.llm.lookups import (
    PAYLOAD_SCHEMA,
    Block,
    LookupResults,
    Lookup,
    frozen,
    pack_matrix,
    unpack_matrix,
)
from sillon.llm.scratch import stored
from sillon.sources.storage import create_directory, get_qualified_uri
from sillon.sources.task_files import open_file, write_file

BLOCK_BYTES = 6 << 20
MAPPED_BYTES = 1 << 30
# Size of a vocabulary entry: hash, rank and count.
WORD_BYTES = 24
# A word is salted across one more shard for each 1/16 of a shard that its n-grams would fill.
SALTS_PER_SHARD = 16
BOUNDARY_HASH = np.uint64(0)
SCORES_SCHEMA = (
    "doc_id LONG, n_tokens LONG, n_known LONG, base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class NgramModel:
    """The location and partitioning metadata of an n-gram model.

    ``spread_words`` lists the words salted across multiple shards, at most ``SALTS_PER_SHARD`` per shard.
    No single shard has their total count or backoff, so these are stored in ``spread_counts`` and
    ``spread_backoffs``. No files are written for ``empty_shards`` and ``empty_parts``.
    """

    uri: str
    order: int
    n_tokens: int
    n_words: int
    n_parts: int
    n_shards: int
    trie_bytes: int = 0
    empty_parts: list[int] = field(default_factory=list)
    empty_shards: list[int] = field(default_factory=list)
    spread_words: list[int] = field(default_factory=list)
    spread_counts: list[int] = field(default_factory=list)
    spread_backoffs: list[float] = field(default_factory=list)

    def path(self, kind: str, file_id: int) -> str:
        """Return the file path of a ``vocabulary`` partition or a ``trie`` shard."""
        return f"{self.uri}/{kind}-{file_id:06d}.arrow"

    def ids_of(self, part: int, ranks: np.ndarray) -> np.ndarray:
        """Convert a partition's ranks to word ids. Frequent words get lower ids; 0 is reserved for unknown words."""
        return ranks * self.n_parts + part + 1

    def lanes_of(self, counts: np.ndarray) -> np.ndarray:
        """Return the number of shards to salt n-grams across, given the counts of their first words."""
        return np.minimum(
            counts // (self.n_tokens // (self.n_shards * SALTS_PER_SHARD) + 1) + 1,
            self.n_shards,
        )

    def words_by_part(
        self, block: Block
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each partition id with its words' indices in the block and their hashes, sorted by hash."""
        hashes = block["hashes"]
        for part, idx in group_indices(hashes % self.n_parts):
            idx = idx[np.argsort(hashes[idx])]
            yield part, idx, hashes[None, idx]

    def find_words(self, part: int, keys: np.ndarray) -> np.ndarray:
        """Look up each word's id and training count. Both are 0 for unknown words."""
        if part in self.empty_parts:
            return np.zeros((2, keys.shape[1]), np.int64)
        vocab = ngram_trie.map_arrays(self.path("vocabulary", part))
        idx = np.searchsorted(vocab["hashes"][:-1], keys[0])
        ranks = vocab["ranks"][idx]
        return np.stack((self.ids_of(part, ranks), vocab["counts"][ranks])) * (
            vocab["hashes"][idx] == keys[0]
        )

    def ngrams_by_shard(
        self, block: Block
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard id with its n-grams' start positions and word ids, one column per n-gram.

        An n-gram starts at every token except the last, and is padded with id 0 past the end of its text.
        """
        ids = block["ids"]
        stream = block["stream"]
        ends = _text_end_positions(block)
        first, second = stream[:-1], stream[1:]
        id_hashes = (splitmix64(ids) >> 34).astype(np.uint32)
        n_salts = self.lanes_of(block["counts"]).astype(np.uint32)
        offsets = np.arange(self.order)[:, None]
        for shard, starts in group_indices(
            (id_hashes[first] + id_hashes[second] % n_salts[first]) % self.n_shards
        ):
            yield shard, starts, ids[stream.take(starts + offsets, mode="clip")] * (
                starts + offsets <= ends[starts]
            )

    def find_ngrams(self, shard: int, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability terms from ``ngram_trie.lookup_ngrams``, stacked above the backoff weights."""
        if shard in self.empty_shards:
            return np.repeat(np.float32([[0], [1]]), self.order - 1, axis=0).repeat(
                ngrams.shape[1], axis=1
            )
        return np.concatenate(
            ngram_trie.lookup_ngrams(
                ngram_trie.map_arrays(self.path("trie", shard)), ngrams
            )
        )


def fit_ngram_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    tokens_per_shard: int = 2_000_000,
    words_per_part: int = 1_000_000,
    mapped_bytes: int = MAPPED_BYTES,
) -> NgramModel:
    """Fit an unpruned n-gram model on all rows, including duplicates, and write it to a new directory.

    Empty input produces a model with an empty vocabulary that assigns probability 1 to every text.
    """
    if order < 2:
        raise ValueError("A model needs n-grams of two words or more.")
    texts = select_id_and_bytes(docs)
    uri = create_directory(docs.sparkSession, folder)
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "hash LONG, count LONG"
    )
    word_counts = stored(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count")), "words"
    )
    n_tokens, n_words = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    model = NgramModel(
        uri,
        order,
        n_tokens,
        n_words,
        n_words // words_per_part + 1,
        n_tokens // tokens_per_shard + 1,
    )
    model = _write_tries(texts, _write_vocabulary(word_counts, model), mapped_bytes)
    write_file(f"{uri}/model.json", [json.dumps(asdict(model)).encode()])
    return model


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model fully written by ``fit_ngram_model``, even if its directory has since been moved."""
    uri = get_qualified_uri(spark, folder)
    return NgramModel(
        **{**json.loads(open_file(f"{uri}/model.json").read()), "uri": uri}
    )


def score_texts(
    docs: DataFrame, model: NgramModel, mapped_bytes: int = MAPPED_BYTES
) -> DataFrame:
    """Score each text, returning one ``SCORES_SCHEMA`` row per input row. Extra input columns are ignored.

    ``score`` is the log10 probability of the whole text. ``base_score`` is its log10 probability
    under the unigram model alone, with add-one smoothing that also covers unknown words.
    """
    texts = select_id_and_bytes(docs)
    score_fn = partial(_score_block, model)
    lookup = Lookup(model.ngrams_by_shard, model.find_ngrams, np.float32)
    if model.trie_bytes <= mapped_bytes:
        return _map_blocks(
            texts,
            model,
            mapped_bytes,
            lambda block: score_fn(block, lookup.here(block)),
            SCORES_SCHEMA,
        )
    return lookup.routed(
        _map_blocks(texts, model, mapped_bytes, frozen, PAYLOAD_SCHEMA),
        score_fn,
        SCORES_SCHEMA,
    )


def _token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Tokenize each block into a ``stream`` of indices into its distinct ``hashes``, delimited by ``boundaries``."""
    for block in rebatch_by_text_size(batches, BLOCK_BYTES):
        words = tokenize_lowercase(block["text"])
        yield {
            "doc_id": block["doc_id"].fill_null(0).to_numpy(),
            "no_id": block["doc_id"].is_null().to_numpy(False),
            "hashes": np.append(words.hashes, BOUNDARY_HASH).view(np.int64),
            "stream": np.insert(words.codes, words.offsets, len(words.hashes)),
            "boundaries": words.offsets + np.arange(len(words.offsets)),
        }


def _map_blocks(
    texts: DataFrame,
    model: NgramModel,
    mapped_bytes: int,
    func: Callable[[Block], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each token block, after replacing its hashes with vocabulary ``ids`` and ``counts``."""
    lookup = Lookup(model.words_by_part, model.find_words, np.int64)

    def process_block(block: Block, found: LookupResults) -> pa.RecordBatch:
        vocab_entries = np.zeros((2, len(block["hashes"])), np.int64)
        for idx, values in found:
            vocab_entries[:, idx] = values
        # Sorting by id gives frequent words small indices, which improves compression and cache locality.
        ids, first_idx, codes = np.unique(
            vocab_entries[0], return_index=True, return_inverse=True
        )
        encoded = {
            "ids": ids,
            "counts": vocab_entries[1, first_idx],
            "stream": codes[block["stream"]],
        }
        return func({name: block[name] for name in block if name != "hashes"} | encoded)

    def process_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            process_block(block, lookup.here(block)) for block in _token_blocks(batches)
        )

    if model.n_words * WORD_BYTES <= mapped_bytes:
        return texts.mapInArrow(process_locally, schema)
    return lookup.routed(
        texts.mapInArrow(
            lambda batches: map(frozen, _token_blocks(batches)), PAYLOAD_SCHEMA
        ),
        process_block,
        schema,
    )


def _text_end_positions(block: Block) -> np.ndarray:
    """For each n-gram start, return the position of the boundary token that ends its text."""
    return np.repeat(block["boundaries"][1:], np.diff(block["boundaries"]))


def _score_block(
    model: NgramModel, block: Block, found: LookupResults
) -> pa.RecordBatch:
    """Score each text in a block from the probability terms and backoff weights of its n-grams."""
    stream = block["stream"]
    boundaries = block["boundaries"]
    ends = _text_end_positions(block)
    ngram_values = np.empty((2 * (model.order - 1), len(ends)), np.float32)
    for idx, values in found:
        ngram_values[:, idx] = values
    prob_terms, backoffs = np.split(ngram_values, 2)
    salted_positions = np.flatnonzero(
        (model.lanes_of(block["counts"]) > 1)[stream[:-1]]
    )
    backoff_idx = np.searchsorted(model.spread_words, block["ids"])[
        stream[salted_positions]
    ]
    backoffs[0, salted_positions] = np.array(model.spread_backoffs)[backoff_idx]

    counts = block["counts"][stream[1:]]
    unigram_probs = (counts + 1) / (model.n_tokens + model.n_words + 1)
    probs = unigram_probs.copy()
    for depth in range(model.order - 1):
        idx = np.flatnonzero(np.arange(len(ends)) + depth < ends)
        probs[idx + depth] = (
            prob_terms[depth, idx] + backoffs[depth, idx] * probs[idx + depth]
        )
    per_token = {
        "n_known": np.sign(counts),
        "base_score": np.log10(unigram_probs),
        "score": np.log10(probs.clip(max=1)),
    }
    per_doc = {
        name: np.add.reduceat(values, boundaries[:-1])
        for name, values in per_token.items()
    }
    doc_ids = pa.array(block["doc_id"], mask=block["no_id"].astype(bool))
    return pa.record_batch(
        {"doc_id": doc_ids, "n_tokens": np.diff(boundaries), **per_doc}
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_text_size(batches, 2 * BLOCK_BYTES):
        words = tokenize_lowercase(block["text"])
        hashes = np.append(words.hashes, BOUNDARY_HASH)
        counts = np.append(np.bincount(words.codes), len(block))
        yield pa.record_batch({"hash": hashes.view(np.int64), "count": counts})


def _write_vocabulary(word_counts: DataFrame, model: NgramModel) -> NgramModel:
    """Write the vocabulary partitions and record which words are frequent enough to need salting."""

    def write_part(part: pa.Table) -> pa.Table:
        part = part.sort_by([("count", "descending"), ("hash", "ascending")])
        part_id = part["part"][0].as_py()
        hashes = part["hash"].to_numpy()
        counts = part["count"].to_numpy()
        ranks = np.argsort(hashes)
        arrays = {"hashes": hashes[ranks], "ranks": ranks, "counts": counts}
        ngram_trie.save_arrays(model.path("vocabulary", part_id), arrays)
        salted = np.flatnonzero(model.lanes_of(counts) > 1)
        return pa.table(
            {
                "part": part["part"][:1],
                "spread": _listed(model.ids_of(part_id, salted), counts[salted]),
            }
        )

    parts = word_counts.withColumn("part", pmod("hash", lit(model.n_parts)).cast("int"))
    schema = "part INT, spread ARRAY<STRUCT<word LONG, figure LONG>>"
    part_stats = (
        parts.repartitionById(model.n_parts, "part")
        .groupBy("part")
        .applyInArrow(write_part, schema)
        .collect()
    )
    salted_counts = sorted(entry for row in part_stats for entry in row.spread)
    return replace(
        model,
        empty_parts=sorted({*range(model.n_parts)} - {row.part for row in part_stats}),
        spread_words=[word for word, _ in salted_counts],
        spread_counts=[count for _, count in salted_counts],
    )


def _write_tries(texts: DataFrame, model: NgramModel, mapped_bytes: int) -> NgramModel:
    """Write the trie shards and sum the partial backoff weights of salted words across shards."""

    def count_ngrams(block: Block) -> pa.RecordBatch:
        payloads = {
            shard: pack_matrix(_count_distinct_ngrams(ngrams))
            for shard, _, ngrams in model.ngrams_by_shard(block)
        }
        return pa.record_batch(
            {
                "shard": pa.array(list(payloads), pa.int32()),
                "counted": list(payloads.values()),
            }
        )

    def write_shard(table: pa.Table) -> pa.Table:
        ngram_counts = np.concatenate(
            [unpack_matrix(packed.as_py()) for packed in table["counted"]], axis=1
        )
        run_starts = np.flatnonzero(run_start_mask(ngram_counts[0]))
        words, word_idx = np.unique(ngram_counts[0, run_starts], return_inverse=True)
        totals = np.bincount(word_idx, np.add.reduceat(ngram_counts[-1], run_starts))
        is_salted = np.isin(words, model.spread_words)
        totals[is_salted] = np.array(model.spread_counts)[
            np.searchsorted(model.spread_words, words[is_salted])
        ]
        arrays, backoffs = ngram_trie.build(ngram_counts[:-1], ngram_counts[-1], totals)
        ngram_trie.save_arrays(model.path("trie", table["shard"][0].as_py()), arrays)
        size = sum(array.nbytes for array in arrays.values())
        salted_backoffs = _listed(words[is_salted], backoffs[is_salted])
        return pa.table(
            {"shard": table["shard"][:1], "size": [size], "spread": salted_backoffs}
        )

    partial_counts = _map_blocks(
        texts, model, mapped_bytes, count_ngrams, "shard INT, counted BINARY"
    )
    by_shard = partial_counts.repartitionById(model.n_shards, "shard").groupBy("shard")
    schema = "shard INT, size LONG, spread ARRAY<STRUCT<word LONG, figure DOUBLE>>"
    shard_stats = stored(by_shard.applyInArrow(write_shard, schema), "shards")
    backoffs = dict(
        shard_stats.select(inline("spread")).groupBy("word").sum("figure").collect()
    )
    sizes = dict(shard_stats.select("shard", "size").collect())
    return replace(
        model,
        trie_bytes=sum(sizes.values()),
        empty_shards=sorted({*range(model.n_shards)} - {*sizes}),
        spread_backoffs=[backoffs[word] for word in model.spread_words],
    )


def _count_distinct_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return the sorted distinct n-grams as columns, with their counts in the last row."""
    *_, (_, words, node_idx) = ngram_trie.build_levels(ngrams)
    ngram_counts = np.empty((len(ngrams) + 1, len(words)), np.int64)
    ngram_counts[:-1, node_idx], ngram_counts[-1] = ngrams, np.bincount(node_idx)
    return ngram_counts


def _listed(words: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Zip words and values into a single-row list array of ``(word, figure)`` structs."""
    return pa.ListArray.from_arrays(
        [0, len(words)], pa.StructArray.from_arrays([words, values], ["word", "figure"])
    )
