"""Token ids of whole texts from a tokenizer file, with repeated words encoded once.

Byte-level BPE never merges across the border between a word and the white
space before it, apart from one leading space that belongs to the word.  A
text's ids are therefore the ids of its words in order, and a task looks most
words up among those it has met.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

# Words held at once in each of two generations: when the younger is full, the older is forgotten.
# A corpus has hundreds of thousands of rare words, and encoding one costs as much as finding dozens.
_CACHED_WORDS = 300_000
# Longer ones are encoded each time.
_CACHED_CHARS = 40
# Unicode's white space, as the tokenizer's own word pattern reads it.
_SPACE = "\t-\r \x85\xa0  -     　"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# The tokenizer's own pieces where it is plain where they end: Latin words, punctuation behind
# them and white space. Anything else is one piece up to the next white space.
_PIECES = re.compile(
    f" ?[{_LETTERS}]++(?![^\\0-\\x7f])| ?[!-&(-/:-@\\[-`{{-~]++(?![^{_SPACE}A-Za-z0-9])"
    f"| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_LATIN = re.compile(f" ?[{_LETTERS}]+")


class _Letters(dict):
    """How the tokenizer's model spells each character, by code point."""

    def __init__(self, split):
        self.split = split

    def __missing__(self, code: int) -> str:
        self[code] = spelled = self.split(chr(code))[0][0]
        return spelled


class _Words(dict):
    """Ids by piece of text, as little-endian 32-bit integers; a missing one is encoded when asked for."""

    def __init__(self, tokenizer):
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
        self.letters = _Letters(self.split)
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self._encode(word)
        if len(word) <= _CACHED_CHARS:
            self[word] = found
        return found

    def _encode(self, word: str) -> bytes:
        if _LATIN.fullmatch(word):
            parts = [word.replace(" ", self.letters[32]) if word.isascii() else word.translate(self.letters)]
        else:
            parts = [part for part, _ in self.split(word)]
        return array("I", [token.id for part in parts for token in self.model.tokenize(part)]).tobytes()

    def age(self) -> None:
        """Start a new generation when this one is full."""
        if len(self) > _CACHED_WORDS:
            self.older = dict(self)
            self.clear()


@lru_cache(maxsize=2)
def _words(path: str) -> tuple[_Words, dict[str, bytes], re.Pattern]:
    """Ids by word, ids of special tokens by name, and a pattern of these names."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = {token.content: number.to_bytes(4, "little") for number, token in tokenizer.get_added_tokens_decoder().items()}
    names = "|".join(re.escape(name) for name in sorted(special, key=len, reverse=True))
    return _Words(tokenizer), special, re.compile(f"({names or '(?!)'})")


def token_ids(text: str | None, tokenizer_file: str, end_id: int | None = None) -> bytes:
    """The text's ids, and then ``end_id`` if given, as little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is a byte-level BPE for the tokenizers library.  As there,
    a special token's name in a text stands for that token; none are added
    otherwise.  A null text is empty.
    """
    words, special, names = _words(tokenizer_file)
    words.age()
    parts = names.split(text or "")
    found = b"".join([special[part] if i % 2 else b"".join(map(words.__getitem__, _PIECES.findall(part))) for i, part in enumerate(parts)])
    return found if end_id is None else found + end_id.to_bytes(4, "little")


def forget_words(tokenizer_file: str) -> None:
    """Free the words looked up so far, for a process that goes on with other work."""
    words, _, _ = _words(tokenizer_file)
    words.clear()
    words.older = {}
