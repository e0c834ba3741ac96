"""Language profiles learn from every labelled text."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np

from tabulon.llm.familiarity import HELD_OUT_FOLD, UNSEEN, fit_profiles
from tests.llm.conftest import prose


def test_profiles_count_the_pairs_of_all_texts(spark):
    """More texts than a small sample would take; every pair of bytes outside the held-out fold counts."""
    rows = [(f"{prose(i, 6)} {i}", "aa" if i % 3 else "bb") for i in range(3000)] + [(None, "aa"), ("text", None), ("12", "bb")]
    profiles = fit_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert profiles.languages == ("aa", "bb")
    for name, logs in zip(profiles.languages, profiles.logs):
        counts = np.full((256, 256), UNSEEN)
        for text, lang in rows[:3000]:
            raw = text.lower().encode()
            if lang == name and zlib.crc32(text.encode()) % HELD_OUT_FOLD:
                for (a, b), n in Counter(zip(raw, raw[1:])).items():
                    counts[a, b] += n
        assert np.allclose(logs, np.log(counts / counts.sum(axis=1, keepdims=True)).ravel())
    assert all(-10 < bound < 0 for bound in profiles.bounds)
