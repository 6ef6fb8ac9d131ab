"""Tokenizer files, sent to the executors once and loaded once in each Python worker."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import SparkSession

_loaded: dict[str, object] = {}


class Vocabulary:
    """A tokenizer file: `.json` for the tokenizers library, `.model` for sentencepiece.

    Only the driver reads the file. Its bytes, a few megabytes whatever the
    corpus, reach the tasks as a broadcast. `version` names the file's content
    and the library that applies it.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as f:
            data = f.read()
        self.pieces = path.endswith(".model")
        library = __import__("sentencepiece" if self.pieces else "tokenizers")
        self.version = hashlib.sha256(data + library.__version__.encode()).hexdigest()
        self._data = spark.sparkContext.broadcast(data)

    def load(self):
        """The library's own tokenizer object, kept for the worker's life."""
        if self.version not in _loaded:
            if self.pieces:
                import sentencepiece

                _loaded[self.version] = sentencepiece.SentencePieceProcessor(model_proto=self._data.value)
            else:
                os.environ["TOKENIZERS_PARALLELISM"] = "false"
                import tokenizers

                made = tokenizers.Tokenizer.from_buffer(self._data.value)
                made.no_truncation()
                made.no_padding()
                _loaded[self.version] = made
        return _loaded[self.version]

    def counter(self) -> Callable[[list[str]], list[int]]:
        """A function from texts to their numbers of tokens, without added begin, end or other special tokens."""
        made = self.load()
        if self.pieces:
            return lambda texts: [len(x) for x in made.encode(texts, num_threads=1)]
        return lambda texts: [len(x) for x in made.encode_batch(texts, add_special_tokens=False)]
