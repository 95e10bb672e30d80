"""A keyed permutation of mixed-radix numbers, as a built-in column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from surgecast.llm.columns import let

ROUNDS = 10


def _spelled(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), ",")


def permute(
    symbols: Column, radices: Column, key: str, tweak: Column, *, inverse: bool = False
) -> Column:
    """Map an array with ``0 <= symbols[i] < radices[i]`` one-to-one to another such array.

    This is an alternating Feistel network (Black and Rogaway) whose halves are the even and the odd
    places. A round shifts each symbol of one half, modulo its radix, by a keyed SHA-384 of the other
    half. Every result is in range, so no cycle walking is needed. Each ``tweak`` selects another
    permutation. Both arrays are used many times and should be plain columns or bound by ``let``.
    """

    def one_round(state: Column, number: Column) -> Column:
        def moves(place: Column) -> Column:
            return (place + number) % 2 == 0

        def shifted(digest: Column) -> Column:
            def shift(symbol: Column, place: Column) -> Column:
                step = F.pmod(F.xxhash64(digest, place), radices[place])
                moved = F.pmod(
                    symbol - step if inverse else symbol + step, radices[place]
                )
                return F.when(moves(place), moved).otherwise(symbol)

            return F.transform(state, shift)

        resting = F.filter(state, lambda _, place: ~moves(place))
        message = F.concat_ws(
            "|",
            F.lit(key),
            tweak,
            number.cast("string"),
            _spelled(radices),
            _spelled(resting),
        )
        return let(F.sha2(message, 384), shifted)

    numbers = (
        F.sequence(F.lit(ROUNDS - 1), F.lit(0))
        if inverse
        else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    )
    return F.aggregate(numbers, symbols.cast("array<long>"), one_round)
