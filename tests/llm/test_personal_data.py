"""Places of personal data in texts with many hits."""

from __future__ import annotations

import pytest

from ledgerline.llm.personal_data import BLOCK, find_personal_data


@pytest.mark.parametrize("n", [1, BLOCK, BLOCK + 1, 3 * BLOCK + 5])
def test_every_hit_keeps_its_place(spark, n):
    # Made-up addresses; every other one stands between invalid ip addresses.
    words = [f"u{i}@example.com" + (" 999.1.1.1" if i % 2 else "") for i in range(n)]
    text = "é " + ", ".join(words)
    spans = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert [text[s.start:s.end] for s in spans] == [f"u{i}@example.com" for i in range(n)]
