"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once. The top bits of the hash choose one
of 256 bins, and each bin keeps its smallest hash. An empty bin borrows the value
of a filled one, chosen by a fixed pseudo-random order of its own (optimal
densification), so that two documents borrow alike. Of every bin only the four
lowest bits are stored: 1,024 bits a document. Unequal values agree in those bits
once in 16 times, which ``likeness`` corrects.

All of it is Column expressions: one pass over the text, no shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.functions.text import let

BINS = 256
BITS = 4
SHINGLE_WORDS = 5
#: Tries at a random filled bin before an empty bin ranks all filled ones.
TRIES = 24
_PER_LONG = 64 // BITS
_LOWEST_BITS = 0x1111111111111111


def _shingle_hashes(text: Column, size: int) -> Column:
    """A hash for each run of ``size`` words; fewer words make one shingle, as does none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    words = F.filter(words, lambda w: w != "")
    return let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])))


def _bin(h: Column) -> Column:
    """Bin of a hash, from -128 to 127, in the order of the hashes themselves."""
    return F.shiftright(h, 56)


def _smallest(ordered: Column) -> Column:
    """The first hash of every filled bin."""
    return F.filter(ordered, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(ordered, i - 1))))


def _spread(filled: Column) -> Column:
    """Put each value at the position of its bin, with nulls before it for empty bins."""
    gap = lambda h, i: _bin(h) - F.when(i == 0, F.lit(-129)).otherwise(_bin(F.get(filled, i - 1))) - 1
    return F.flatten(F.transform(filled, lambda h, i: F.concat(
        F.array_repeat(F.lit(None).cast("bigint"), gap(h, i).cast("int")), F.array(h))))


def _filled_up(bins: Column, filled: Column) -> Column:
    """All bins, with a value borrowed for each empty one."""
    def value(at: Column) -> Column:
        tries = [F.get(bins, F.xxhash64(at, F.lit(t)).bitwiseAND(F.lit(BINS - 1))) for t in range(TRIES)]
        ranked = F.transform(filled, lambda h: F.struct(F.xxhash64(at, _bin(h)).alias("rank"), h.alias("h")))
        return F.coalesce(F.get(bins, at), *tries, F.array_min(ranked)["h"])  # stops at the first value found

    return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), value)


def _packed(values: Column) -> Column:
    """The lowest bits of 16 bins in each long."""
    low = lambda at: F.get(values, at).bitwiseAND(F.lit((1 << BITS) - 1))
    return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1), F.lit(_PER_LONG)), lambda at: reduce(
        lambda acc, k: F.shiftleft(acc, BITS).bitwiseOR(low(at + k)), range(1, _PER_LONG), low(at)))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text, as 16 longs that hold 16 bins of four bits each.

    Words are runs of characters other than blanks, tabs and line breaks, in
    lower case. Texts with equal words have equal fingerprints. A null text
    counts as empty; all empty texts share one fingerprint.
    """
    filled = let(F.sort_array(_shingle_hashes(text, shingle_words)), _smallest)
    values = let(filled, lambda f: let(_spread(f), lambda bins: _filled_up(bins, f)))
    return let(values, _packed)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as 256 hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two documents have in common, from 0 to 1.

    The standard error is about 0.03 at most. Null if either fingerprint is null.
    """
    def unequal(k: int) -> Column:
        d = F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))
        d = d.bitwiseOR(F.shiftrightunsigned(d, 1))
        d = d.bitwiseOR(F.shiftrightunsigned(d, 2))  # the lowest bit of each bin now tells
        return F.bit_count(d.bitwiseAND(F.lit(_LOWEST_BITS)))

    apart = reduce(add, map(unequal, range(BINS // _PER_LONG)))
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (1 - apart / BINS - chance) / (1 - chance))
