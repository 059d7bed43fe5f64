"""The bound that lets the near-duplicate join drop documents without partners, on made-up sets."""

import random

from pos_ledger.llm.ngram_join import in_common, prefix_length


def test_linked_sets_share_what_is_due_among_their_rarest():
    rng = random.Random(3)
    linked = 0
    for _ in range(20_000):
        percent = rng.choice([50, 80, 85, 100])
        common = set(rng.sample(range(1000), rng.randint(1, 60)))
        # The worst cases have all that differs among the rarest, in front.
        one, other = (common | set(rng.sample(range(-400, 0), rng.randint(0, 12))) for _ in range(2))
        if 100 * len(one & other) < percent * len(one | other):
            continue
        linked += 1
        heads = [sorted(s)[: prefix_length(len(s), percent) - 1 + in_common(len(s), percent)] for s in (one, other)]
        shared = len(set(heads[0]) & set(heads[1]))
        for s in (one, other):
            assert shared >= in_common(-(-percent * len(s) // 100), percent) >= 1
    assert linked > 1000
