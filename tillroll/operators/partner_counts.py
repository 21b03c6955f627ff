"""Count the common buyers of the items of two blocks, and keep each item's best partners."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Pairs held at once: a strip of seeds times all candidates of the block, and the partners being counted.
CELLS, PARTNERS = 2_000_000, 4_000_000


def partner_counter(blocks: int, top_n: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """A function for one pair of blocks: (seeds, basket) of each customer, as places in the two blocks, and
    (item, n, widest) of their items give (_seed, _cand, n_seed, n_cand, co) of each seed's top_n partners."""

    def count(key: tuple, baskets: pa.Table, items: pa.Table) -> pa.Table:
        of_seed, of_cand = divmod(key[0].as_py(), blocks)
        item, n, widest = (items.column(c).to_numpy() for c in ("item", "n", "widest"))

        def by_place(block: int) -> tuple[np.ndarray, np.ndarray]:
            mine = item % blocks == block
            place = item[mine] // blocks
            held = np.zeros((2, place.max(initial=-1) + 1), np.int64)
            held[:, place] = n[mine], widest[mine]
            return held[0], held[1]

        n_seed, w_seed = by_place(of_seed)
        n_cand, w_cand = by_place(of_cand)
        found = []
        for seed, cand, co in _common_buyers(baskets, len(n_cand)):
            same = (of_seed == of_cand) & (seed == cand)
            seed, cand, co = seed[~same], cand[~same], co[~same]
            co = co + np.bitwise_count(w_seed[seed] & w_cand[cand])
            sim = np.sqrt((co * co).astype(float) / (n_seed[seed] * n_cand[cand]).astype(float))
            # Equal similarities stay in the order of their candidates.
            order = np.lexsort((-sim, seed))
            first = np.searchsorted(seed, seed)
            best = order[np.arange(len(order)) - first < top_n]
            seed, cand = seed[best], cand[best]
            found.append((seed * blocks + of_seed, cand * blocks + of_cand, n_seed[seed], n_cand[cand], co[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 5
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.table(
            [pa.array(c).cast(t) for c, t in zip(columns, types, strict=True)],
            ["_seed", "_cand", "n_seed", "n_cand", "co"],
        )

    return count


def _common_buyers(baskets: pa.Table, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(seed, cand, co) of all pairs with a common buyer, for one strip of seeds after the other, in order."""
    if not baskets.num_rows:
        return
    n_seeds, seeds = _flat(baskets, "seeds")
    sizes, cands = _flat(baskets, "basket")
    order = np.argsort(seeds, kind="stable")
    seeds, buyer = seeds[order].astype(np.int64), np.repeat(np.arange(len(sizes)), n_seeds)[order]
    starts, sizes = (np.cumsum(sizes) - sizes)[buyer], sizes[buyer]
    strip = max(CELLS // width, 1)
    for low in range(0, int(seeds[-1]) + 1, strip):
        at, end = np.searchsorted(seeds, (low, low + strip))
        counts = np.zeros(strip * width, np.int64)
        ends = np.cumsum(sizes[at:end])
        while at < end:
            done = ends[-(end - at)] - sizes[at]
            to = max(end - len(ends) + int(np.searchsorted(ends, done + PARTNERS, "right")), at + 1)
            size = sizes[at:to]
            shift = starts[at:to] - (np.cumsum(size) - size)
            partners = cands[np.arange(size.sum()) + np.repeat(shift, size)]
            counts += np.bincount(np.repeat((seeds[at:to] - low) * width, size) + partners, minlength=len(counts))
            at = to
        pairs = np.flatnonzero(counts)
        yield pairs // width + low, pairs % width, counts[pairs]


def _flat(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of a column's lists, and their values one after the other."""
    lists = table.column(name).combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    return np.diff(lists.offsets.to_numpy()).astype(np.int64), lists.flatten().to_numpy()
