"""Token ids of documents in shard files that can be searched without being unpacked.

Documents are encoded in order, each followed by an end id, and cut into shards at document ends. A shard is one row
of a Parquet file: the ids as a wavelet matrix, the documents' ids and lengths, and how many ids its task wrote before. Spark's writer commits the
files, so a task that is run again leaves no half-written or repeated shard.
"""

from __future__ import annotations

import functools
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairlake.llm.common import slices
from fairlake.llm.wavelet import WaveletMatrix

#: Ids after which a shard is closed at the next document end.
SHARD_IDS = 1 << 20
#: Words whose ids a worker remembers.
REMEMBERED = 400_000
_SHARD = "part int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>, ranks array<binary>"


def _letters(word: str) -> bool:
    """Whether the word is nothing but letters for a tokenizer, too: composed or in lower case, some become a letter and a mark."""
    return word.isalpha() and (word.isascii() or "İ" not in word and unicodedata.normalize("NFC", word).isalpha())


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, so that each different word is encoded only once.

    Runs of letters must be whole pieces for the tokenizer, as for all that split words from punctuation.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.normalizer = self.tokenizer.normalizer
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        size = self.tokenizer.get_vocab_size()
        self.bits = max(1, (size - 1).bit_length())
        self.dtype = np.uint16 if self.bits <= 16 else np.uint32
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.lowers = self._ids(["A"]) == self._ids(["a"])
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words. Words of letters end in exactly one closing id, so many are encoded as one text."""
        plain = [w for w in words if _letters(w)]
        if plain:
            ids = np.array(self.plain.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, self.dtype)
            ends = (np.flatnonzero(self.closes[ids]) + 1) * ids.itemsize
            if len(ends) == len(plain):
                data, ends = ids.tobytes(), ends.tolist()
                self.words.update(zip(plain, map(data.__getitem__, map(slice, [0, *ends], ends))))
        rest = [w for w in words if w not in self.words]
        self.words.update(zip(rest, self._ids(rest)))

    def _split(self, text: str | None) -> list[str]:
        """Parts that can be encoded one by one, in lower case where the tokenizer ignores case."""
        text = text or ""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # they end a word for str.split() but not for tokenizers
            return [text]
        lower = text.lower()
        if any(t in lower for t in self.added):  # tokens like <|endoftext|> are matched as they are written
            return [text]
        # a capital sigma's and a dotted capital i's lower case differ between libraries
        return (lower if self.lowers and "Σ" not in text and "İ" not in text else text).split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as the bytes of an array of ``dtype``; null is empty."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        split = list(map(self._split, texts))
        new = set().union(*split).difference(self.words)
        tails = {}
        for word in new:
            if word[-1] in ".,":
                stem = word.rstrip(".,")
                if _letters(stem):
                    tails[word] = stem, word[len(stem):]
        need = new.difference(tails).union(*tails.values())
        self._learn(list(need.difference(self.words)))
        self.words.update((w, self.words[a] + self.words[b]) for w, (a, b) in tails.items())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker."""
    return WordEncoder(tokenizer_json)


def write_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, in_order: bool = True) -> None:
    """Encode every whole text of ``docs`` (``doc_id, text``) and write the shards to the new folder ``path``.

    ``tokenizer_file`` is a file of the tokenizers library whose tokens never hold white space. With ``in_order`` the
    documents are sorted by ascending ``doc_id`` (null first; equal ids in the order they come in), else they keep the
    order of ``docs``. A null or empty text is only its end id; an empty table gives a folder without shards.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if in_order:
        rows = (rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("doc_id", "row")
                .sortWithinPartitions("doc_id", "row").select("doc_id", "text"))
    def shards(batches):
        encoder = _encoder(tokenizer.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        keys, ids, held, before = [], [], 0, 0
        for batch in slices(batches):
            own, texts = (c.to_pylist() for c in batch.columns[1:])
            part = batch.column(0)[0].as_py()
            for key, data in zip(own, encoder.encode(texts)):
                keys.append(key)
                ids.append(data + end)
                held += len(ids[-1]) // len(end)
                if held >= SHARD_IDS:
                    yield _shard(part, before, keys, ids, encoder)
                    keys, ids, held, before = [], [], 0, before + held
        if keys:
            yield _shard(part, before, keys, ids, encoder)

    rows.select(F.spark_partition_id(), "doc_id", "text").mapInArrow(shards, _SHARD).write.option("compression", "zstd").parquet(path)


def _shard(part: int, before: int, keys: list, ids: list[bytes], encoder: WordEncoder) -> pa.RecordBatch:
    sequence = np.frombuffer(b"".join(ids), encoder.dtype)
    matrix = WaveletMatrix.build(sequence, encoder.bits)
    lists = pa.list_(pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([matrix.n], pa.int64()),
         pa.array([keys], pa.list_(pa.int64())), pa.array([[len(x) // sequence.itemsize for x in ids]], pa.list_(pa.int64())),
         pa.array([[p.tobytes() for p in matrix.planes]], lists), pa.array([[r.tobytes() for r in matrix.ranks]], lists)],
        names=["part", "before", "n_tokens", "doc_ids", "lengths", "planes", "ranks"])


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a folder with ``start``, the number of ids before each."""
    shards = spark.read.schema(_SHARD).parquet(path)
    # one total for each task that wrote the folder
    totals = shards.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()
    earlier, starts = 0, []
    for part, n in totals:
        starts.append((part, earlier))
        earlier += n
    offsets = F.broadcast(spark.createDataFrame(starts, "part int, earlier long"))
    return shards.join(offsets, "part").withColumn("start", F.col("earlier") + F.col("before"))


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the ids that the shards hold."""
    def read(batches):
        for batch in slices(batches, 1):
            start, n, keys, lengths, planes, ranks = (c.to_pylist()[0] for c in batch.columns)
            ids = memoryview(WaveletMatrix(n, planes, ranks).decode().astype("<u4").tobytes())
            ends = np.cumsum(lengths)
            first = ends - lengths
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(first.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(first + start), pa.array(lengths, pa.int64()),
                                              pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (read_shards(spark, path).select("start", "n_tokens", "doc_ids", "lengths", "planes", "ranks")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``position`` of every occurrence of an id in the whole sequence, looked up in the shards' planes."""
    def find(batches):
        for batch in slices(batches, 1):
            start, n, planes, ranks = (c.to_pylist()[0] for c in batch.columns)
            matrix = WaveletMatrix(n, planes, ranks)
            yield pa.RecordBatch.from_arrays([pa.array([start + matrix.select(token, k) for k in range(matrix.count(token))],
                                                       pa.int64())], names=["position"])

    return read_shards(spark, path).select("start", "n_tokens", "planes", "ranks").mapInArrow(find, "position long")
