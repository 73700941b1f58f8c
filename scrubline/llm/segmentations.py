"""Sampled SentencePiece segmentations, without replacement.

The lattice of a text holds every way to cut it into pieces of the vocabulary.
A path's weight falls with the rank of its pieces.  Gumbel top-k draws distinct
paths: each path gets its log-probability plus Gumbel noise, and the k largest
win.  The noise is drawn from the top down, so an A* search only opens the
branches that win.

Perturbed values are held as arrival times ``exp(-value)``, in which the
largest of a group with probability p arrives after an exponential time of
rate p, and a branch never arrives before the path it leaves.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.llm.columns import table

MODEL = "piece_bpe_32k.model"
SPACE = "\u2581"
CACHED_EDGES = 500_000
# Texts whose new words are looked at together.
TOGETHER = 16
SCHEMA = "doc_id long, sample int, ids array<int>, log_prob double, inclusion double"


def next_places(pieces: dict[str, int], letters: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All beginnings of pieces as places in a table, to be followed a letter at a time.

    From the beginning at place ``x``, letter ``c`` leads to place ``base[x] + c``
    if ``owner`` there is ``x``; the empty beginning is at place 0.  The third
    array holds the piece that a beginning is, or -1.
    """
    longer: dict[str, list[str]] = {}
    for x in {p[:n] for p in pieces for n in range(1, len(p) + 1)}:
        longer.setdefault(x[:-1], []).append(x)
    # Beginnings with many letters after them are placed first; the others fill the gaps.
    order = sorted(longer, key=lambda x: (-len(longer[x]), x))
    size = sum(map(len, longer.values())) + 2 * len(letters) + 2
    taken, place, bases = bytearray(2 * size), {"": 0}, {}
    taken[0] = free = 1
    many = True
    for x in order:
        steps = [letters[y[-1]] for y in longer[x]]
        low = min(steps)
        if many and len(steps) == 1:
            many, free = False, 1
        free = at = taken.index(0, max(free, low + 1))
        while any(taken[at - low + c] for c in steps):
            free = at = taken.index(0, at + 1)
        bases[x] = at - low
        for y, c in zip(longer[x], steps):
            place[y] = at - low + c
            taken[place[y]] = 1
    base, owner, piece = np.zeros(2 * size, np.int64), np.full(2 * size, -1), np.full(2 * size, -1)
    for x, low in bases.items():
        base[place[x]] = low
        for y in longer[x]:
            owner[place[y]], piece[place[y]] = place[x], pieces.get(y, -1)
    return base, owner, piece


class Lattice:
    """All ways to cut words into pieces, kept for the words met so far.

    No piece spans the space before a word, so every word has a lattice of its
    own.  Its nodes are places in the word and its edges are pieces.  The edges
    of a node lie together, shorter pieces first, and the last one stands for the
    node.  An edge's probability is its share of the weight of all ways that
    lead from its node to the end of the word.
    """

    def __init__(self, model: str, sharpness: float) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        n = self.model.get_piece_size()
        names = [self.model.id_to_piece(i) for i in range(n)]
        # Bytes and unknown characters can't be cut in another way; a surrogate, which no text has, stands for each.
        fixed = [i for i in range(n) if self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i)]
        self.marks = {chr(0xD800 + m): i for m, i in enumerate(fixed)}
        self.written = names.copy()
        for mark, i in self.marks.items():
            self.written[i] = mark
        self.bytes = [self.written[i] for i in fixed if self.model.is_byte(i)]
        self.plain = {p: i for i, p in enumerate(names) if self.written[i] == p}
        alphabet = sorted({c for p in self.plain for c in p})
        self.unknown = re.compile(f"[^{re.escape(''.join(alphabet))}]+")
        self.word = re.compile(f"[\ud800-\udfff]|{SPACE}*[^{SPACE}\ud800-\udfff]+|{SPACE}+")
        self.letter = np.zeros(0x110000, np.uint16)
        self.letter[[ord(c) for c in alphabet]] = np.arange(len(alphabet))
        self.base, self.owner, self.piece_at = next_places(self.plain, {c: i for i, c in enumerate(alphabet)})
        self.weight = -sharpness * np.log(np.arange(n) + 2.0)
        self.first: dict[str, int] = {}
        self.n_edges = 0
        # Of every edge: the start of its share of the node's numbers, log-probability, ways through it, piece and next node.
        self.since, self.log, self.ways, self.piece, self.next = (np.empty(2 * CACHED_EDGES, x) for x in (np.uint32, float, float, np.int32, np.int64))

    def best(self, text: str) -> np.ndarray:
        """The model's own pieces."""
        return np.array(self.model.encode(text), np.int32)

    def marked(self, text: str) -> str:
        """A text as the pieces write it, with marks for what only bytes can write."""
        return self.unknown.sub(self.marks_of, self.model.normalize(text))

    def marks_of(self, unknown: re.Match) -> str:
        return "".join(map(self.bytes.__getitem__, unknown[0].encode())) if self.bytes else self.written[self.model.unk_id()]

    def nodes(self, texts: list[str]) -> list[np.ndarray]:
        """The first node of every word in marked texts; valid until the next call."""
        if self.n_edges > CACHED_EDGES:
            self.first.clear()
            self.n_edges = 0
        words = [self.word.findall(x) for x in texts]
        if new := [w for w in dict.fromkeys(itertools.chain.from_iterable(words)) if w not in self.first]:
            self.add(new)
        return [np.array([self.first[w] for w in x], np.int64) for x in words]

    def add(self, words: list[str]) -> None:
        """Build the lattices of new words, all together."""
        words.sort(key=len, reverse=True)
        lone = [(at, self.marks[w]) for at, w in enumerate(words) if w in self.marks]
        size = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)

        # Nodes are numbered by their distance from the end, then by word; node 0 is the end of all words.
        wide = len(words) - np.searchsorted(size[::-1], np.arange(1, size[0] + 1))
        level = np.concatenate([[0, 1], 1 + wide.cumsum()]).astype(np.int64)
        far = np.repeat(np.arange(1, size[0] + 1, dtype=np.int64), wide)
        n = len(far) + 1
        rank = np.arange(1, n, dtype=np.int64) - level[far]
        letter = np.zeros(n, np.int64)
        letter[1:] = self.letter[codes[size.cumsum()[rank] - far]]
        after = np.zeros(n, np.int64)
        after[1:] = np.where(far > 1, level[far - 1] + rank, 0)

        # Edges: from every node, follow the text as long as some piece goes on like it.
        start = to = np.arange(1, n, dtype=np.int64)
        place, counts, found = np.zeros(n - 1, np.int64), np.zeros(n, np.int64), []
        while len(start):
            step = self.base.take(place) + letter.take(to)
            on = (self.owner.take(step) == place).nonzero()[0]
            start, place, to = start.take(on), step.take(on), after.take(to.take(on))
            piece = self.piece_at.take(place)
            whole = (piece >= 0).nonzero()[0]
            own = start.take(whole)
            found.append((own, counts.take(own), to.take(whole), piece.take(whole)))
            counts[own] += 1
            on = ((to > 0) & (self.base.take(place) != 0)).nonzero()[0]
            start, place, to = start.take(on), place.take(on), to.take(on)
        heads = counts.cumsum() - counts
        total = int(counts.sum())
        piece, to = np.empty(total, np.int64), np.empty(total, np.int64)
        for own, nth, ends, pieces in found:
            at = heads[own] + nth
            piece[at], to[at] = pieces, ends

        # Weights and numbers of ways to the end, from the last place of every word to its first.
        # Every character of a piece is a piece too, so each place has a way to the end.
        rest, ways, score, share, through = np.zeros(n), np.ones(n), self.weight[piece], np.empty(total), np.empty(total)
        for low, high in itertools.pairwise(level[1:].tolist()):
            own = slice(heads[low], heads[high] if high < n else total)
            first, each = heads[low:high] - heads[low], counts[low:high]
            score[own] += rest[to[own]]
            through[own] = ways[to[own]]
            top = np.maximum.reduceat(score[own], first)
            odds = np.exp(score[own] - np.repeat(top, each))
            sums = np.add.reduceat(odds, first)
            share[own] = odds / np.repeat(sums, each)
            rest[low:high] = top + np.log(sums)
            ways[low:high] = np.add.reduceat(through[own], first)

        # Every edge gets numbers below 2**32 by its probability, and at least one.
        each = counts[1:]
        numbers = (share * ((1 << 32) - 2 * np.repeat(each, each).astype(np.int64))).astype(np.int64) + 1
        since = numbers.cumsum() - numbers
        since -= np.repeat(since[heads[1:]], each)

        for at, i in lone:
            piece[heads[level[1] + at]] = i
        last = heads + counts - 1 + self.n_edges
        last[0] = -1
        new = slice(self.n_edges, self.n_edges + total)
        values = {"since": since, "log": score - np.repeat(rest[1:], each), "ways": through, "piece": piece, "next": last[to]}
        for name, value in values.items():
            held = getattr(self, name)
            if new.stop > len(held):
                held = np.concatenate([held[: new.start], np.empty(new.stop, held.dtype)])
                setattr(self, name, held)
            held[new] = value
        self.first.update(zip(words, last[level[size] + np.arange(len(words))].tolist()))
        self.n_edges = new.stop

    def draw(self, texts: list[np.ndarray], rngs: list[np.random.Generator]) -> list[tuple[np.ndarray, np.ndarray]]:
        """A way from every node of every text to the end of its word: positions in the text, in order, and edges."""
        sizes = [len(x) for x in texts]
        first = np.cumsum([0, *sizes])
        at = np.concatenate([np.empty(0, np.int64), *texts])
        word = np.arange(len(at))
        words, edges = [word[:0]], [at[:0]]
        while len(word):
            number = np.concatenate([rng.integers(1 << 32, size=n) for rng, n in zip(rngs, sizes) if n])
            edge = at.copy()
            below = (number < self.since.take(edge)).nonzero()[0]
            number, lower = number.take(below), edge.take(below)
            while len(below):
                lower -= 1
                edge[below] = lower
                on = (number < self.since.take(lower)).nonzero()[0]
                below, number, lower = below.take(on), number.take(on), lower.take(on)
            words.append(word)
            edges.append(edge)
            at = self.next.take(edge)
            on = (at >= 0).nonzero()[0]
            word, at = word.take(on), at.take(on)
            sizes = np.diff(word.searchsorted(first)).tolist()
        word = np.concatenate(words)
        order = word.argsort(kind="stable")
        word, edge = word.take(order), np.concatenate(edges).take(order)
        cuts = word.searchsorted(first).tolist()
        return [(word[low:high] - n, edge[low:high]) for n, (low, high) in zip(first.tolist(), itertools.pairwise(cuts))]

    def untaken(self, node: int, taken: list[list[int]]) -> tuple[int, np.ndarray]:
        """The first edge of ``node``, and for all its edges the probability of the ways that are not ``taken``."""
        low = node
        while self.since[low]:
            low -= 1
        left, ways = np.exp(self.log[low : node + 1]), self.ways[low : node + 1].copy()
        for way in taken:
            left[way[0] - low] -= np.exp(self.log[way].sum())
            ways[way[0] - low] -= 1
        return low, np.where(ways > 0, np.maximum(left, 1e-300), 0.0)

    def other_way(self, node: int, taken: list[list[int]], rng: np.random.Generator) -> list[int]:
        """A way from ``node`` to the end of its word, by probability, that is not ``taken``."""
        way: list[int] = []
        while taken:
            low, left = self.untaken(node, taken)
            upto = left.cumsum()
            edge = low + int((upto / upto[-1]).searchsorted(rng.random(), "right"))
            way.append(edge)
            taken = [x[1:] for x in taken if x[0] == edge]
            node = int(self.next[edge])
        while node >= 0:
            number, edge = rng.integers(1 << 32), node
            while number < self.since[edge]:
                edge -= 1
            way.append(edge)
            node = int(self.next[edge])
        return way

    def sample(self, ids: np.ndarray, k: int, rng: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
        """Up to ``k`` distinct paths of a text, given by its best pieces, with log-probability and chance of inclusion."""
        return self.sample_from(self.nodes(["".join(map(self.written.__getitem__, ids))]), k, [rng])[0]

    def sample_from(self, texts: list[np.ndarray], k: int, rngs: list[np.random.Generator]) -> list[list[tuple[np.ndarray, float, float]]]:
        """The same for texts given by the first nodes of their words, each with its own random numbers."""

        def open_path(n: int, word: np.ndarray, edge: np.ndarray, arrival: float, since: int, rng: np.random.Generator) -> dict:
            """A path of ``n`` words with the arrival times of the branches that leave it from word ``since`` on."""
            p = np.bincount(word, self.log.take(edge), n)
            before = np.concatenate([[0.0], np.cumsum(p)])
            with np.errstate(divide="ignore"):
                times = np.logaddexp(arrival, np.log(rng.exponential(size=n)) - before[:-1] - np.log(-np.expm1(p)))
            times[:since] = np.inf
            return {"word": word, "edge": edge, "log_prob": before[-1], "before": before, "times": times, "used": {}}

        found = [[open_path(len(at), *way, float(np.log(rng.exponential())), 0, rng)] for at, way, rng in zip(texts, self.draw(texts, rngs), rngs)]
        going = [x for x in zip(texts, found, rngs) if len(x[0])]
        for _ in range(k - 1):
            branches = []
            for at, paths, rng in going:
                path = min(paths, key=lambda x: x["times"].min())
                t = int(path["times"].argmin())
                arrival = path["times"][t]
                if arrival == np.inf:
                    continue
                word, edge = path["word"], path["edge"]
                low, high = word.searchsorted([t, t + 1])
                used = path["used"].setdefault(t, [edge[low:high].tolist()])
                way = self.other_way(int(at[t]), used, rng)
                used.append(way)
                rest = self.untaken(int(at[t]), used)[1].sum()
                path["times"][t] = np.logaddexp(arrival, np.log(rng.exponential()) - path["before"][t] - np.log(rest)) if rest > 0 else np.inf
                branches.append((at, paths, rng, t, arrival, [word[:low], np.full(len(way), t)], [edge[:low], way]))
            going = [x[:3] for x in branches]
            later = self.draw([at[t + 1 :] for at, _, _, t, *_ in branches], [rng for _, _, rng, *_ in branches])
            for (at, paths, rng, t, arrival, words, edges), (word, edge) in zip(branches, later):
                paths.append(open_path(len(at), np.concatenate([*words, word + t + 1]), np.concatenate([*edges, edge]), arrival, t + 1, rng))
            if not going:
                break
        return [self.scored(paths) for paths in found]

    def scored(self, paths: list[dict]) -> list[tuple[np.ndarray, float, float]]:
        """Pieces, log-probability and chance of inclusion of a text's paths."""
        bound = min(x["times"].min(initial=np.inf) for x in paths)
        chance = lambda lp: 1.0 if bound == np.inf else float(-np.expm1(-np.exp(min(lp + bound, 50.0))))
        return [(self.piece.take(x["edge"]), float(x["log_prob"]), chance(x["log_prob"])) for x in paths]


@lru_cache(maxsize=1)
def lattice(model: str, sharpness: float) -> Lattice:
    return Lattice(model, sharpness)


def sample_segmentations(docs: DataFrame, model: str, samples: int = 2, sharpness: float = 1.0, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, sample, ids, log_prob, inclusion``: distinct segmentations of every whole text.

    Draws depend on the seed, the id and the text alone, so a repeated task or
    another partitioning gives the same samples.  A text with fewer paths than
    ``samples`` gives all it has; NULL and empty texts give one empty path.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = lattice(model, sharpness)
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for low in range(0, batch.num_rows, TOGETHER):
                ids, texts = (x.to_pylist() for x in batch.slice(low, TOGETHER).columns)
                texts = [x or "" for x in texts]
                rngs = [np.random.default_rng([seed, zlib.crc32(x.encode()), 0 if i is None else i % (1 << 63)]) for i, x in zip(ids, texts, strict=True)]
                for i, found in zip(ids, grid.sample_from(grid.nodes([grid.marked(x) for x in texts]), samples, rngs), strict=True):
                    rows += [(i, n, *x) for n, x in enumerate(found)]
                    size += sum(len(x[0]) for x in found)
                    if size > 200_000:
                        yield packed(rows)
                        rows, size = [], 0
            if rows:
                yield packed(rows)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(run, SCHEMA)


def packed(rows: list[tuple]) -> pa.RecordBatch:
    doc, sample, ids, log_prob, inclusion = zip(*rows, strict=True)
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    columns = [pa.array(doc, pa.int64()), pa.array(sample, pa.int32()), pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(log_prob), pa.array(inclusion)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "sample", "ids", "log_prob", "inclusion"])


def decode(model: str):
    """A column function that turns piece ids back into text."""

    @F.pandas_udf(T.StringType())
    def decoded(ids: pd.Series) -> pd.Series:
        return pd.Series([lattice(model, 1.0).model.decode([int(i) for i in x]) for x in ids], dtype="object")

    return decoded


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return sample_segmentations(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
