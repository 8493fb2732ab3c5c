"""Encode texts with a tokenizer file, cutting them at spaces so that a repeated word is encoded once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
from tokenizers import Tokenizer

from pricebook.llm.common import kept_for_stage

LONG_WORD = 64
CACHED_WORDS = 800_000
ODD_SPACE = re.compile(r" (?=\s|$)")
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
MARKS = r""".,!?;:)"#$%&*"""
MARKS_AFTER_WORD = re.compile(f"[{MARKS}](?<=[A-Za-z].)[{MARKS}]*(?= |\\Z)")
SINGLE_LINE_END = re.compile(r"\n(?<=\S\n)(?=\S)")
MARK_AND_LINE_END = "a.\nb"  # four pieces if a splitting sets line ends apart
NO_SPACE = "\0"  # before a word: no space stood there


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + n) for n, b in enumerate(others)}


BYTE_LETTERS = byte_letters()


def cut_words(text: str) -> list[str]:
    """Words for a tokenizer that drops white space: no token reaches across a space or a line end.

    A mark after a letter always starts a token, so a word and the marks after it are cut apart.
    """
    return MARKS_AFTER_WORD.sub(r" \g<0>", text.replace("\n", " ")).split(" ")


def cut_spaced(text: str, line_ends_apart: bool) -> list[str]:
    """Words for byte-level splitting, which takes one space with the word after it.

    A text may be cut before any space that a visible character follows; further white space stays at the end of the
    word before. That space is left out, and words without one get NO_SPACE: the first one, marks cut from a word, and,
    if the splitting sets ``line_ends_apart``, a single line end and the word after it. A text that holds this character
    itself stays whole.
    """
    if NO_SPACE in text:
        return [NO_SPACE + text]
    if line_ends_apart:
        text = SINGLE_LINE_END.sub(" \0\n \0", text)
    text = MARKS_AFTER_WORD.sub(" \\0\\g<0>", text)
    words = SPACE_BEFORE_WORD.split(text) if ODD_SPACE.search(text) else text.split(" ")
    words[0] = NO_SPACE + words[0]
    return words


def with_spaces(words: list[str]) -> list[str]:
    """Words from ``cut_spaced`` as they stood in the text."""
    return [word[1:] if word.startswith(NO_SPACE) else " " + word for word in words]


class WordEncoder:
    """Encodes texts as little-endian ids by joining the ids of their words.

    ``encode_words`` turns words, as ``cut`` returns them, into the bytes of their ids. If ``lowers``, case makes no
    difference to ids. Words up to LONG_WORD characters are remembered, about CACHED_WORDS of them; longer ones are
    encoded each time.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[tuple[str, bytes]]], cut: Callable[[str], list[str]],
                 lowers: bool):
        self.encode_words, self.cut, self.lowers = encode_words, cut, lowers
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as bytes; null counts as empty."""
        if self.lowers:
            texts = [text.lower() if text and text.isascii() else text for text in texts]
        texts = [self.cut(text) if text else [] for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set().union(*texts) - self.known.keys())
        self.known.update(self.encode_words(new))
        out = [b"".join(map(self.known.__getitem__, words)) for words in texts]
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        return out


def word_encoder(tokenizer_json: str, dtype: str = "<u4") -> WordEncoder:
    """One encoder per worker process and tokenizer, kept for the tasks of a stage.

    Special tokens' strings in a text are ordinary text.
    """
    return kept_for_stage((tokenizer_json, dtype), lambda: new_word_encoder(tokenizer_json, dtype))


def new_word_encoder(tokenizer_json: str, dtype: str) -> WordEncoder:
    """Words of composed letters need no normalizing or splitting, so they go straight to the file's merge model."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    merge = tokenizer.model.tokenize
    lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
    spaced = bool(tokenizer.encode(" ", add_special_tokens=False).ids)
    space = BYTE_LETTERS[ord(" ")] if spaced else ""
    id_bytes = [i.tobytes() for i in np.arange(max(tokenizer.get_vocab().values()) + 1).astype(dtype)]

    def encode_words(words: list[str]) -> Iterator[tuple[str, bytes]]:
        others = []
        for word in words:
            letters = word.removeprefix(NO_SPACE) if spaced else word
            if not letters.isalpha() or not letters.isascii() and max(letters) >= "\u0130":
                others.append(word)
                continue
            spelled = letters.lower() if lowers else letters
            if not spelled.isascii():
                spelled = spelled.encode().decode("latin-1").translate(BYTE_LETTERS)
            tokens = merge(space + spelled if len(letters) == len(word) else spelled)
            yield word, b"".join([id_bytes[token.id] for token in tokens])
        written = with_spaces(others) if spaced else others
        for word, encoding in zip(others, tokenizer.encode_batch_fast(written, add_special_tokens=False)):
            yield word, np.array(encoding.ids, dtype).tobytes()

    splitter = tokenizer.pre_tokenizer
    apart = splitter is not None and len(splitter.pre_tokenize_str(MARK_AND_LINE_END)) == 4
    return WordEncoder(encode_words, partial(cut_spaced, line_ends_apart=apart) if spaced else cut_words, lowers)


def id_type(tokenizer_json: str, *more_ids: int) -> str:
    """The narrowest unsigned type that holds every id of the tokenizer and ``more_ids``."""
    size = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), *(i + 1 for i in more_ids), 0)
    return "<u2" if size < 1 << 16 else "<u4"
