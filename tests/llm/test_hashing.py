import re

import pytest

from shopgauge.llm.hashing import hash_tokens
from tests.llm.support import generate_text

_IDEOGRAPH_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = f"[{_IDEOGRAPH_RANGES}]|[^\\W_{_IDEOGRAPH_RANGES}]+"


@pytest.mark.parametrize("punctuation", [False, True])
@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "a_b, ab ba 漢字x🙂!!\x00 ab",
        generate_text(1, 30_000),
        "x" * 200_000 + " y x",
    ],
    ids=["empty", "blank", "mixed", "long", "long word"],
)
def test_hashes_match_if_and_only_if_tokens_match(text, punctuation):
    tokens = re.findall(_WORD_PATTERN + r"|(?:[^\w\s]|_)+" * punctuation, text)
    hashes = hash_tokens(text, punctuation).tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )
