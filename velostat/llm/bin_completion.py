"""Packing token pieces into as few fixed-length sequences as possible by bin completion.

Only lengths matter for packing, and a length is at most the capacity: however many documents there
are, the instance is a table of at most ``capacity`` counts. The search runs on that table. It takes
the largest length left, lists the fillings that complete its sequence and are not dominated (no
filling is kept that another one beats by swapping in a larger piece), and uses the chosen filling
for as many sequences as the counts allow. A depth-first search tries the fillings in order of
waste, first the plans that pass over few of them; a branch ends when its waste already costs a
sequence more than the best plan so far allows.
The search starts from the best of several plans of best fits on the same counts.

The plan is a short list of patterns. Spark then numbers the pieces of each length and looks up
the place that the plan has for each number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.encoding import token_ids
from velostat.session import ensure_checkpoint_dir

Pattern = tuple[tuple[int, ...], int]  # lengths in one sequence, number of such sequences


def best_fit_decreasing(counts: dict[int, int], capacity: int, mixed_up_to: int = 0, draws: int = 2) -> list[Pattern]:
    """Fill each sequence from its largest piece down, always with the largest piece that fits.

    Best fits use up the pieces that go well together and leave those that do not. So where the largest
    piece is at most ``mixed_up_to``, pieces of any size are drawn beside it while two more fit, and only the
    rest is filled by best fits; the filling with the least waste in ``draws`` draws is used.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    order = sorted(left)
    random = Random(0)
    plan: list[Pattern] = []
    while order:
        mixed = order[-1] <= mixed_up_to
        fillings = []
        for _ in range(draws if mixed else 1):
            filling, room = {order[-1]: 1}, capacity - order[-1]
            while mixed and room >= 2 * order[0]:
                n = order[random.randrange(bisect_right(order, room - order[0]))]
                if filling.get(n, 0) == left[n]:
                    break
                filling[n] = filling.get(n, 0) + 1
                room -= n
            at = bisect_right(order, room) - 1
            while at >= 0:
                n = order[at]
                if take := min(left[n] - filling.get(n, 0), room // n):
                    filling[n] = filling.get(n, 0) + take
                    room -= take * n
                at = min(at, bisect_right(order, room)) - 1
            fillings.append((room, len(fillings), filling))
        filling = min(fillings)[2]
        times = min(left[n] // k for n, k in filling.items())
        if mixed:  # leave some for other fillings
            times = max(1, times // 4)
        plan.append((tuple(n for n, k in filling.items() for _ in range(k)), times))
        for n, k in filling.items():
            left[n] -= k * times
            if not left[n]:
                order.remove(n)
    return plan


def size_of(plan: list[Pattern]) -> int:
    return sum(times for _, times in plan)


def best_first_plan(counts: dict[int, int], capacity: int, fewest: int) -> list[Pattern]:
    """The best plan of best fits, from plain ones and from mixed ones up to different lengths: some spread
    over all lengths, then closer and closer to the best of them."""
    order = sorted(counts)
    plans = {-1: best_fit_decreasing(counts, capacity)}
    step = max(1, len(order) // 8)
    near = range(step - 1, len(order), step)
    while min(map(size_of, plans.values())) > fewest:
        for k in near:
            if 0 <= k < len(order) and k not in plans:
                plans[k] = best_fit_decreasing(counts, capacity, order[k])
        if step == 1:
            break
        step = max(1, step // 2)
        best = min((size_of(p), k) for k, p in plans.items() if k >= 0)[1]
        near = range(best - step, best + step + 1, step)
    return min(plans.values(), key=size_of)


def completions(left: dict[int, int], room: int, most_waste: int) -> Iterator[tuple[int, ...] | None]:
    """Undominated ways to fill ``room`` with any number of pieces, least waste first.

    A filling is dominated if there is a piece left that fits into its waste, or that can take the place
    of a smaller one. None stands for a dead end, so that the caller can count it as a step.
    """
    order = sorted(n for n, c in left.items() if c and n <= room)
    most = [min(left[n], room // n) for n in order]
    sums = [1]  # bit s of entry k: the first k lengths have pieces that add up to s
    for n, rest in zip(order, most):
        reached, take = sums[-1], 1
        while rest:
            take = min(take, rest)
            reached |= reached << n * take & (2 << room) - 1
            rest -= take
            take *= 2
        sums.append(reached)

    def fill(end: int, space: int, waste: int, free: int) -> Iterator[tuple[int, ...] | None]:
        """Fill ``space`` exactly with the first ``end`` lengths; ``free`` is the smallest longer one with a piece left."""
        if not space:
            yield () if (order[0] if end else free) > waste else None
            return
        dead = True
        for k in range(end - 1, -1, -1):
            if not sums[k + 1] >> space & 1:
                break
            n = order[k]
            if free - n > waste:
                for times in range(min(most[k], space // n), 0, -1):
                    if sums[k] >> space - n * times & 1:
                        dead = False
                        for rest in fill(k, space - n * times, waste, n if times < left[n] else free):
                            yield None if rest is None else (n,) * times + rest
            free = n
        if dead:
            yield None

    for waste in range(min(room, most_waste) + 1):
        if sums[-1] >> room - waste & 1:
            yield from fill(len(order), room - waste, waste, 2 * room + 1)


def fewest_sequences(counts: dict[int, int], capacity: int) -> int:
    """A lower bound: no two pieces over half the capacity share a sequence, and the room beside them
    is of use only to pieces that fit it. The best bound over all sizes of small pieces left out."""
    n = np.zeros(capacity + 2, np.int64)
    n[list(counts)] = list(counts.values())
    number, tokens = np.cumsum(n), np.cumsum(n * np.arange(capacity + 2))
    half = capacity // 2
    least = np.arange(0, half + 1)  # pieces shorter than this are left out
    large = number[capacity] - number[half]
    fits_some = capacity - least
    beside = (number[fits_some] - number[half]) * capacity - (tokens[fits_some] - tokens[half])
    small = tokens[half] - np.where(least > 0, tokens[np.maximum(least - 1, 0)], 0)
    return int(max(large + np.maximum(0, -(-(small - beside) // capacity)).max(), -(-tokens[capacity] // capacity)))


def pack_counts(counts: dict[int, int], capacity: int, nodes: int = 10_000) -> list[Pattern]:
    """Patterns that pack ``counts[length]`` pieces of each length into sequences of ``capacity``.

    ``nodes`` bounds the steps of the search; when they are used up, the best plan found so far is
    returned. It always packs every piece, and never uses more sequences than best-fit decreasing.
    """
    counts = {int(n): int(c) for n, c in counts.items() if c > 0}
    if any(not 0 < n <= capacity for n in counts):
        raise ValueError("lengths must lie between 1 and the capacity")
    total = sum(n * c for n, c in counts.items())
    fewest = fewest_sequences(counts, capacity)
    best = best_first_plan(counts, capacity, fewest)
    best_size = size_of(best)
    steps = 0

    def choices(left: dict[int, int], order: list[int]) -> Iterator[tuple[int, ...] | None]:
        first = order[-1]
        options = completions(left | {first: left[first] - 1}, capacity - first, (best_size - 1) * capacity - total - waste)
        return ((first, *o) if o is not None else None for o in options)

    left, order = dict(counts), sorted(counts)
    # The pattern that led to a step, how many fillings may be passed over from there on, and how many were
    # tried. Only the last step's fillings are in memory; those of the others are listed again on return.
    stack: list[tuple[Pattern | None, int, int]] = []
    options: Iterator[tuple[int, ...] | None] = iter(())
    waste = size = allowed = 0
    more_to_try = True
    while best_size > fewest and steps < nodes:
        if not stack:
            if not more_to_try:
                break
            stack.append((None, allowed, 0))
            options = choices(left, order)
            allowed += 1
            more_to_try = False
        done, spare, tried = stack[-1]
        stack[-1] = (done, spare, tried + 1)
        filling = next(options, ()) if spare >= 0 else ()
        more_to_try |= spare < 0
        steps += 1
        if filling is None:
            continue
        if not filling:
            stack.pop()
            if done:
                lengths, times = done
                size -= times
                waste -= times * (capacity - sum(lengths))
                for n in lengths:
                    left[n] += times
                order = sorted(n for n, c in left.items() if c)
                options = islice(choices(left, order), stack[-1][2], None)
            continue
        times = min(left[n] // filling.count(n) for n in set(filling))
        more = times * (capacity - sum(filling))
        if -(-(total + waste + more) // capacity) >= best_size:
            continue
        stack[-1] = (done, spare - 1, tried + 1)
        for n in filling:
            left[n] -= times
        order = [n for n in order if left[n]]
        size += times
        waste += more
        if order:
            stack.append(((filling, times), spare, 0))
            options = choices(left, order)
            continue
        if size < best_size:
            best_size, best = size, [p for p, _, _ in stack if p] + [(filling, times)]
        size -= times
        waste -= more
        for n in filling:
            left[n] += times
        order = sorted(n for n, c in left.items() if c)
    return best


def places(plan: list[Pattern]) -> list[tuple[int, int, int, int, int]]:
    """(length, first number, how many, first sequence, offset) for each run of a plan's pieces."""
    out = []
    given: dict[int, int] = {}
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            out.append((n, given.get(n, 0), times, sequence, offset))
            given[n] = given.get(n, 0) + times
            offset += n
        sequence += times
    return out


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each document, end it with ``end_id``, and cut what is longer than ``capacity``.

    All pieces of a cut document but the first are full, so that only one needs packing. Returns
    ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers).
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for i, ids in enumerate(token_ids(tokenizer, batch.column(1).to_pylist())):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(i, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            at, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(pieces, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, rows_per_slice: int = 500_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    Adds ``sequence_id`` and ``offset`` to the columns of ``token_pieces``. Each document is followed
    by ``end_id``, so an empty or null text is one token long. Repeated rows are packed as often as
    they occur. An empty table gives no rows. The pieces are written once below the checkpoint folder,
    so that a lost executor cannot change their numbers.

    Pieces of one length are numbered in slices of about ``rows_per_slice`` rows, dealt by hash, so a
    length that a third of all documents share is spread over many tasks.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = token_pieces(documents, tokenizer, capacity, end_id, id_col, text_col).checkpoint()
    # At most one row for each length up to the capacity, whatever the size of the input.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = places(pack_counts(counts, capacity))
    key = np.array([(n << 40) + first for n, first, *_ in runs], np.int64)
    order = np.argsort(key)
    key, sequence, offset = key[order], *(np.array([r[k] for r in runs], np.int64)[order] for k in (3, 4))

    slices = max(8, sum(counts.values()) // rows_per_slice)
    dealt = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    sizes = dealt.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    numbered = dealt.withColumn("number", F.row_number().over(within) - 1).join(sizes, ["length", "slice"])
    numbered = numbered.withColumn("number", F.col("number") + F.col("before"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = dict(zip(batch.schema.names, batch.columns))
            number = table.pop("number").to_numpy()
            wanted = (table["length"].to_numpy() << 40) + number
            run = np.searchsorted(key, wanted, "right") - 1
            table["sequence_id"] = pa.array(sequence[run] + wanted - key[run])
            table["offset"] = pa.array(offset[run])
            yield pa.RecordBatch.from_arrays(list(table.values()), list(table))

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return numbered.select(*columns, F.col("number").cast("long").alias("number")).mapInArrow(placed, f"{schema}, sequence_id long, offset long")
