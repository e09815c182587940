"""K-way merge of sorted runs using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Yield all items from the sorted runs in order, breaking ties by run index.

    Each internal node stores the loser of its comparison, so replacing the winner takes one comparison
    per tree level. Only the head of each run is held in memory.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def read_next_entry(run_index: int) -> tuple:
        """Return ``(is_exhausted, item, run_index)`` for the run's next item. Exhausted runs sort last."""
        for item in iterators[run_index]:
            return False, item, run_index
        return True, run_index, run_index

    if not n_runs:
        return
    losers = [None] * n_runs
    winners = [None] * n_runs + [
        read_next_entry(run_index) for run_index in range(n_runs)
    ]
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1]
    while not winner[0]:
        _, item, run_index = winner
        yield item
        winner = read_next_entry(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
