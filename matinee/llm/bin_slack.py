"""Minimum bin slack packing (Gupta and Ho, 1999) of a histogram of lengths.

Running time depends on the capacity, not on the number of items: a minimum-slack combination
remains optimal until too few items of one of its lengths are left, so it is reused until then.
"""

from collections import Counter
from collections.abc import Iterator, Mapping


def find_min_slack_combination(available: list[int], capacity: int) -> Counter:
    """Return the item counts by length that fill as much of ``capacity`` as possible.

    ``available[n]`` is the number of items of length n. Bit s of ``subset_sums`` is set if a subset
    of the items tried so far sums to s. Long items are tried first and the search stops at an
    exact fit, which saves the short ones for later gaps.
    """
    subset_sums = 1
    history = []
    mask = (2 << capacity) - 1
    for length in range(capacity, 0, -1):
        for _ in range(min(available[length], capacity // length)):
            history.append((length, subset_sums))
            subset_sums |= (subset_sums << length) & mask
        if subset_sums >> capacity:
            break
    combination = Counter()
    target = subset_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> target & 1:
            combination[length] += 1
            target -= length
    return combination


def generate_bin_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (pattern, bin count) pairs that together pack every item in ``histogram``.

    As in Fleszar and Hindi (2002), each bin starts with the longest remaining item, which would
    otherwise be the hardest to place at the end.
    """
    available = [histogram.get(length, 0) for length in range(capacity + 1)]
    for longest in range(capacity, 0, -1):
        while available[longest]:
            available[longest] -= 1
            pattern = find_min_slack_combination(available, capacity - longest)
            available[longest] += 1
            pattern[longest] += 1
            num_bins = min(
                available[length] // count for length, count in pattern.items()
            )
            for length, count in pattern.items():
                available[length] -= num_bins * count
            yield pattern, num_bins
