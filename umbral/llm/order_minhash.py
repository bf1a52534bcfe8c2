"""Document fingerprints that follow edit distance: Order MinHash in SQL functions.

The text's overlapping k-word pieces are numbered by occurrence, so that repeats count.
Hashing deals them into bins; each bin keeps its few smallest, puts them back into text
order and hashes them as one tuple. A bin with fewer pieces than a tuple has, as in short
texts, takes the smallest of all pieces by a hash of its own, so order counts there too. Two texts agree in a bin only if they have the same
pieces there in the same order. Everything happens inside the row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 32  # a power of two
PLACE = 24  # bits that hold a piece's place in the text


def order_minhash(text: Column, words: int = 2, tuple_size: int = 2) -> Column:
    """Array of ``BINS`` integers for a text, all 0 if it has no pieces.

    Null and wordless texts have no pieces. The last pieces are shorter than ``words``, so
    that short texts and endings count too.
    """
    places = F.lit((1 << PLACE) - 1)
    hashed = lambda x: x.bitwiseAND(F.lit(-1 << PLACE))
    let = lambda value, body: F.element_at(F.transform(F.array(value), body), 1)  # value is worked out once

    def pieces(tokens: Column) -> Column:
        piece = lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(words)])
        return F.sort_array(F.transform(tokens, lambda t, i: hashed(piece(i)).bitwiseOR(i.cast("bigint").bitwiseAND(places))))

    def numbered(ordered: Column) -> Column:
        run = lambda x: F.shiftright(x, PLACE)
        begins = F.filter(F.transform(ordered, lambda x, i: F.when((i == 0) | (run(F.get(ordered, i - 1)) != run(x)), i)), lambda i: i.isNotNull())
        number = lambda x, n: hashed(F.xxhash64(run(x), n)).bitwiseOR(x.bitwiseAND(places))
        return let(
            begins,
            lambda b: F.sort_array(
                F.flatten(F.transform(b, lambda at, k: F.transform(F.slice(ordered, at + 1, F.coalesce(F.get(b, k + 1), F.size(ordered)) - at), number)))
            ),
        )

    bin_of = lambda x: F.shiftrightunsigned(x, 64 - BINS.bit_length() + 1)

    def smallest(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i < tuple_size) | (bin_of(F.get(ordered, i - tuple_size)) != bin_of(x)))

    def signature(ordered: Column, chosen: Column) -> Column:
        def of_bin(b: Column) -> Column:
            again = lambda x: hashed(F.xxhash64(F.shiftright(x, PLACE), b)).bitwiseOR(x.bitwiseAND(places))
            of_all = F.slice(F.sort_array(F.transform(ordered, again)), 1, tuple_size)
            own = let(F.filter(chosen, lambda x: bin_of(x) == b), lambda o: F.when(F.size(o) < tuple_size, of_all).otherwise(o))
            in_order = F.transform(F.array_sort(F.transform(own, lambda x: F.struct(x.bitwiseAND(places).alias("at"), F.shiftright(x, PLACE).alias("piece")))), lambda s: s["piece"])
            return let(in_order, lambda t: F.when(F.size(t) > 0, F.xxhash64(t).bitwiseAND(F.lit(0xFFFE)) + 1).otherwise(0).cast("int"))

        return F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint")), of_bin)

    tokens = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return let(let(let(tokens, pieces), numbered), lambda ordered: let(smallest(ordered), lambda chosen: signature(ordered, chosen)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins filled in either fingerprint that agree; 1 if both are empty."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    filled = F.size(F.filter(pairs, lambda p: (p["a"] != 0) | (p["b"] != 0)))
    equal = F.size(F.filter(pairs, lambda p: (p["a"] != 0) & (p["a"] == p["b"])))
    return F.when(filled == 0, F.lit(1.0)).otherwise(equal / filled)


def as_hex(signature: Column) -> Column:
    """A fingerprint as text, four hexadecimal digits a bin."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x), 4, "0"))), "")
