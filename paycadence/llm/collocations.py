"""Mining collocations: phrases whose words stand together more often than their parts would suggest.

Texts become blocks of up to some million places in one language, a place for each word and one for each end of a piece,
so phrases never reach from one piece into the next. Length by length, every place is given the number of the frequent
phrase that starts there. Two frequent phrases at adjacent places make a candidate a word longer. Each block sends the
distinct candidates it holds, with their counts, to parts by a hash; a part adds up what all blocks have, numbers the
candidates that are frequent in the whole corpus, and sends the numbers back.

Candidates travel as pairs of numbers in arrays, so a phrase costs some bytes for each block, never a row, and is spelled
out only once it is known to be frequent.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycadence.llm.common import as_bytes, keep, rows_of

PIECE_END = b"."
SEPARATORS = bytes.maketrans(b".,;:!?\n\v\f\r", PIECE_END * 10)
HELD = 2_000_000  # places that a task holds at a time before it stores the largest block
PART_BITS = 10  # candidates are counted in 1024 parts
#: Multiplying by an odd number spreads pairs evenly over the parts, and can be undone
SPREAD = 0x9E3779B97F4A7C15
GATHER = pow(SPREAD, -1, 2**64)
WORDS = "lang string, block long, places array<int>, part int, words string, n array<int>"
PAIRS = "block long, part int, pairs array<long>, n array<int>"
NUMBERS = "block long, part int, numbers array<int>, id int, lang string, word string, pair long, n long"


def word_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of words, A-Z lower-cased and split at blanks; pieces end at punctuation and line breaks.

    A block has a row with its places, each the index of a word or -1, and a row for each part with the block's words
    there (one a line) and their counts. Indexes go through the parts in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: dict[str, defaultdict] = {}
        places: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}
        stored = TaskContext.get().partitionId() << 32

        def store(lang: str) -> pa.RecordBatch:
            nonlocal stored
            stored += 1
            del sizes[lang]
            _, *words = number.pop(lang)  # the first is the end of a piece
            parts = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % (1 << PART_BITS)
            order = np.argsort(parts, kind="stable")
            index = np.full(len(words) + 1, -1, np.int32)
            index[order + 1] = np.arange(len(words))
            at = index[np.concatenate(places.pop(lang))]
            used, starts = np.unique(parts[order], return_index=True)
            ends = [*starts[1:].tolist(), len(words)]
            lines = [b"\n".join([words[i] for i in order[a:b].tolist()]) for a, b in zip(starts.tolist(), ends)]
            rows = len(used) + 1
            columns = {
                "lang": pa.repeat(lang, rows),
                "block": pa.repeat(pa.scalar(stored, pa.int64()), rows),
                "places": pa.array([at, *[None] * len(used)], pa.list_(pa.int32())),
                "part": pa.array([None, *used.tolist()], pa.int32()),
                "words": pa.array([None, *lines], pa.binary()).cast(pa.string()),
                "n": lists([0, 0, *ends], np.bincount(at[at >= 0], minlength=len(words)), pa.int32()),
            }
            return pa.record_batch(columns)

        for langs, texts in rows_of(batches, "lang", "text"):
            for lang, text in zip(langs.to_pylist(), as_bytes(texts)):
                words = text.lower().translate(SEPARATORS).replace(PIECE_END, b" . ").split()
                if lang not in number:
                    number[lang] = defaultdict()
                    number[lang].default_factory = number[lang].__len__
                    number[lang][PIECE_END], places[lang], sizes[lang] = 0, [], 0
                places[lang].append(np.fromiter(map(number[lang].__getitem__, [*words, PIECE_END]), np.int32, len(words) + 1))
                sizes[lang] += len(words) + 1
                if sum(sizes.values()) > HELD:
                    yield store(max(sizes, key=sizes.get))
        for lang in list(sizes):
            yield store(lang)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(run, WORDS)


def lists(ends: list[int] | np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """Consecutive lists of the values; ends: 0, then where each list ends."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def adjacent_pairs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers at adjacent places, spread and sorted; each place's index among them or -1; their counts."""
    both = (places[:-1] >= 0) & (places[1:] >= 0)
    first, second = places[:-1][both].astype(np.uint64), places[1:][both].astype(np.uint64)
    pairs, which, n = np.unique((first << np.uint64(32) | second) * np.uint64(SPREAD), return_inverse=True, return_counts=True)
    index = np.full(len(places), -1, np.int32)
    index[:-1][both] = which
    return pairs, index, n


def block_pairs(blocks: DataFrame) -> DataFrame:
    """For each block and part, the distinct pairs of numbers at adjacent places, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, column in rows_of(batches, "block", "places"):
            for block, places in zip(names, column):
                pairs, _, n = adjacent_pairs(places.values.to_numpy())
                used, starts = np.unique((pairs >> np.uint64(64 - PART_BITS)).astype(np.int32), return_index=True)
                ends = np.append(starts, len(pairs))
                yield pa.record_batch([pa.repeat(block, len(used)), pa.array(used), lists(ends, pairs.view(np.int64), pa.int64()), lists(ends, n, pa.int32())], ["block", "part", "pairs", "n"])

    return blocks.select("block", "places").mapInArrow(run, PAIRS)


def number_frequent(found: DataFrame, least: int) -> DataFrame:
    """Numbers of the words or pairs that occur at least so often in all blocks.

    found: rows of word_blocks or block_pairs. Each gives a row with the numbers of its words or pairs, -1 for rare ones.
    A row more for each frequent one has its number as id, its count, and what it is.
    """
    spelled = "words" in found.columns

    def run(rows: pa.Table) -> pa.Table:
        part, blocks = rows["part"][0].as_py(), rows["block"].combine_chunks()
        counts = rows["n"].combine_chunks()
        n, ends = counts.flatten().to_numpy(), np.append(0, np.cumsum(pc.list_value_length(counts)))
        if spelled:
            words = pc.split_pattern(rows["words"].combine_chunks(), "\n").flatten()
            langs = rows["lang"].combine_chunks().take(pa.array(np.repeat(np.arange(len(blocks)), np.diff(ends))))
            coded = pc.binary_join_element_wise(langs, words, "\n").dictionary_encode()
            which, size = coded.indices.to_numpy(), len(coded.dictionary)
            place = np.zeros(size, np.int64)
            place[which] = np.arange(len(which))
        else:
            pairs, which = np.unique(rows["pairs"].combine_chunks().flatten().to_numpy(), return_inverse=True)
            size = len(pairs)
        totals = np.zeros(size, np.int64)
        np.add.at(totals, which, n)
        often = np.flatnonzero(totals >= least)
        ids = np.full(size, -1, np.int64)
        ids[often] = (np.arange(len(often)) << PART_BITS) + part
        back = pa.table({"block": blocks, "part": pa.repeat(pa.scalar(part, pa.int32()), len(blocks)), "numbers": lists(ends, ids[which], pa.int32())})
        new = {"id": pa.array(ids[often], pa.int32()), "n": pa.array(totals[often])}
        if spelled:
            new |= {"lang": langs.take(pa.array(place[often])), "word": words.take(pa.array(place[often]))}
        else:
            new["pair"] = pa.array((pairs[often].view(np.uint64) * np.uint64(GATHER)).view(np.int64))
        both = pa.concat_tables([back, pa.table(new)], promote_options="default")
        return pa.table({name: both[name] if name in both.column_names else pa.nulls(len(both), kind) for name, kind in KINDS.items()})

    return found.groupBy("part").applyInArrow(run, NUMBERS)


KINDS = {"block": pa.int64(), "part": pa.int32(), "numbers": pa.list_(pa.int32()), "id": pa.int32(), "lang": pa.string(), "word": pa.string(), "pair": pa.int64(), "n": pa.int64()}


def place_numbers(blocks: DataFrame, numbered: DataFrame, indexed: bool) -> DataFrame:
    """The blocks with the number of the frequent phrase that starts at each place, or -1.

    indexed: places hold indexes of words, as word_blocks has them; else numbers of phrases a word shorter.
    """

    def run(own: pa.Table, found: pa.Table) -> pa.Table:
        places = own["places"][0].values.to_numpy()
        index = places if indexed else adjacent_pairs(places)[1]
        # Index -1 reads the last number, that of no phrase
        numbers = np.append(found.sort_by("part")["numbers"].combine_chunks().flatten().to_numpy(), np.int32(-1))
        return pa.table({"block": own["block"], "places": lists([0, len(places)], numbers[index], pa.int32())})

    back = numbered.where("numbers is not null").select(F.col("block").alias("of"), "part", "numbers")
    return blocks.select("block", "places").groupBy("block").cogroup(back.groupBy("of")).applyInArrow(run, "block long, places array<int>")


def spell_phrases(numbered: DataFrame, shorter: DataFrame) -> DataFrame:
    """id, lang, phrase, last word and n of numbered pairs of phrases, which overlap in all but a word at each end."""
    pairs = numbered.where("id is not null").select("id", "n", F.shiftright("pair", 32).cast("int").alias("first"), F.col("pair").bitwiseAND(2**32 - 1).cast("int").alias("second"))
    pairs = pairs.join(shorter.select(F.col("id").alias("first"), "lang", "phrase"), "first")
    pairs = pairs.join(shorter.select(F.col("id").alias("second"), "last"), "second")
    return pairs.select("id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n")


def exact(column: str | Column) -> Column:
    return F.col(column).cast("decimal(20,0)") if isinstance(column, str) else column.cast("decimal(20,0)")


def score_phrases(counts: DataFrame, candidates: DataFrame) -> DataFrame:
    """candidates (lang, phrase, n) with l, r and score of the cut into two parts that scores lowest.

    score is a million times the phrase's count over the mean count of its parts, rounded down. Of equal cuts the first counts.
    """
    words = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.size("words")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.withColumns({"_a": exact("a") * 2_000_000, "_parts": exact("l") + exact("r")}).withColumn("score", F.expr("_a div _parts"))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("low")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "low.l", "low.r", "low.score")


def drop_covered(scored: DataFrame, candidates: DataFrame, share: int = 80) -> DataFrame:
    """Without phrases that mostly (share percent of their occurrences or more) belong to one longer candidate."""
    words = F.split("phrase", " ")
    spans = F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " ")),
    )
    longer = candidates.select("lang", "n", words.alias("words")).where(F.size("words") > 2)
    inner = longer.select("lang", "n", F.explode(F.flatten(spans)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("_longer"))
    joined = scored.join(inner, ["lang", "phrase"], "left")
    return joined.where(F.col("_longer").isNull() | (exact("_longer") * 100 < exact("a") * share)).drop("_longer")


def mine_collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's best phrases of 2 to longest words.

    docs: text and lang; a null lang counts as "und", a null text as empty. Phrases that occur less than least times are
    left out. a is the phrase's count, l and r those of its parts, n that of all words of the language. Ranks go by
    score, then a, then the phrase in byte order, so reruns agree. Repeated rows count each time; an empty table gives none.
    """
    found = keep(word_blocks(docs), "words")
    blocks, found = found.where("places is not null"), found.where("part is not null")
    totals = found.groupBy("lang").agg(F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n"))
    by_length: list[DataFrame] = []
    for length in range(1, longest + 1):
        if by_length:
            blocks = keep(place_numbers(blocks, numbered, indexed=length == 2), f"phrases-{length - 1}")
            found = block_pairs(blocks)
        numbered = keep(number_frequent(found, least), f"numbers-{length}")
        words = numbered.where("id is not null").select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n")
        by_length.append(keep(spell_phrases(numbered, by_length[-1]) if by_length else words, f"phrase-counts-{length}"))
    counts = reduce(DataFrame.unionByName, by_length).select("lang", "phrase", "n")
    candidates = counts.where(F.col("phrase").contains(" "))
    best = drop_covered(score_phrases(counts, candidates), candidates)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
