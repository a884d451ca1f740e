"""Model factories: picklable objects that build a model once per Python worker.

A classifier factory, called with no arguments, returns a function from a float32 batch of
shape (batch, 3, height, width) to logits of shape (batch, classes). A generator factory
returns a function from a list of prompts and a list of settings dicts to, per prompt, a
list of ``(text, n_tokens)`` candidates.

Built models are cached per worker process (keyed by the factory, which must be hashable),
so each executor loads the weights once however many tasks it runs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

_CACHE: dict = {}
_WARMED: dict = {}


def load(factory):
    """The model built by ``factory`` in this worker, building it on first use."""
    model = _CACHE.get(factory)
    if model is None:
        model = factory()
        _CACHE[factory] = model
    return model


def still_cold(factory, wanted: int, at_hand: int) -> int:
    """How many of the ``at_hand`` items should warm up the model of ``factory`` in this worker.

    A model is warm after ``wanted`` items, whichever tasks they came from, and stays so as long as
    the worker keeps it loaded. The items are counted as used.
    """
    taken = max(0, min(wanted - _WARMED.get(factory, 0), at_hand))
    _WARMED[factory] = _WARMED.get(factory, 0) + taken
    return taken


@dataclass(frozen=True)
class ChannelMeanClassifier:
    """A weight-free classifier: its logits are the mean of each tensor channel.

    Deterministic and cheap, it measures what the evaluation pipeline itself costs and gives
    results that do not depend on batching or partitioning.
    """

    def __call__(self):
        def predict(batch: np.ndarray) -> np.ndarray:
            return batch.reshape(batch.shape[0], batch.shape[1], -1).mean(axis=2, dtype=np.float64).astype(np.float32)

        return predict


@dataclass(frozen=True)
class OnnxClassifier:
    """A frozen classifier: an ONNX file that every executor can read, or the bytes of one."""

    file: str | bytes
    input_name: str | None = None
    threads: int = 1

    def __call__(self):
        import onnxruntime

        opts = onnxruntime.SessionOptions()
        opts.intra_op_num_threads = self.threads
        session = onnxruntime.InferenceSession(self.file, opts, providers=["CPUExecutionProvider"])
        name = self.input_name or session.get_inputs()[0].name

        def predict(batch: np.ndarray) -> np.ndarray:
            return np.asarray(session.run(None, {name: batch.astype(np.float32)})[0])

        return predict


def stored_classifiers(model_files: DataFrame) -> dict[str, OnnxClassifier]:
    """The classifiers in a table of ``model_name, content``, by name.

    Their bytes pass through Spark's driver and are broadcast with the job that uses them, so
    together they must fit into a worker's memory, as they must to be run there.
    """
    return {name: OnnxClassifier(bytes(content)) for name, content in model_files.select("model_name", "content").collect()}


@dataclass(frozen=True)
class CyclingGenerator:
    """A deterministic text generator that honours the generation settings.

    Candidate j repeats the prompt's white-space tokens cyclically, starting at token j, until
    ``max_tokens`` tokens are produced (never fewer than ``min_tokens``). A prompt without
    tokens gives empty candidates. Like a real generator behind the same interface, it is
    called on batches and must give each request the same output however it is batched.
    """

    def __call__(self):
        def generate(prompts: list[str], settings: list[dict]) -> list[list[tuple[str, int]]]:
            out = []
            for prompt, s in zip(prompts, settings):
                toks = (prompt or "").split()
                n = int(s.get("n", 1) or 1)
                want = max(int(s.get("max_tokens") or 0), int(s.get("min_tokens") or 0))
                cands = []
                for j in range(n):
                    if not toks or want <= 0:
                        cands.append(("", 0))
                        continue
                    words = [toks[(j + i) % len(toks)] for i in range(want)]
                    cands.append((" ".join(words), len(words)))
                out.append(cands)
            return out

        return generate


@dataclass(frozen=True)
class ImageSizeGenerator:
    """A deterministic image-and-text generator: the prompt, a space and the image's size in bytes."""

    def __call__(self):
        def generate(prompts: list[str], settings: list[dict], images: list[bytes]) -> list[list[tuple[str, int]]]:
            answers = [f"{prompt} {len(image or b'')}" for prompt, image in zip(prompts, images)]
            return [[(answer, len(answer.split()))] for answer in answers]

        return generate
