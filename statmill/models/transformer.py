"""Classify full-length texts with a pretrained transformer exported to ONNX.

The export is a directory with `model.onnx`, `tokenizer.json` and `config.json`. The model takes
`input_ids` and `attention_mask` and returns one row of logits per sequence; the config defines the
class labels in `id2label`. Executors need the `onnxruntime` and `tokenizers` packages.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

from statmill.models.classifiers import BatchClassifier, Predictor

EXPORT_FILES = ("model.onnx", "tokenizer.json", "config.json")


def build_transformer_classifier(
    model_dir: str,
    version: str = "1",
    window_tokens: int = 512,
    windows_per_call: int = 32,
) -> BatchClassifier:
    """Build a classifier from the export at `model_dir`.

    `model_dir` must be a URI that PyArrow can open on every executor.
    """
    export = _OnnxExport(str(model_dir).rstrip("/"), window_tokens, windows_per_call)
    return BatchClassifier(export.load, version)


@dataclass(frozen=True)
class _OnnxExport:
    folder: str
    window_tokens: int
    windows_per_call: int

    def load(self) -> Predictor:
        """Load the model and tokenizer and return a batch prediction function.

        A long text is split into multiple windows rather than truncated. Its logits are the
        length-weighted mean of its windows' logits.
        """
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        model_bytes, tokenizer_bytes, config_bytes = map(self._read, EXPORT_FILES)
        model = onnxruntime.InferenceSession(model_bytes, options)
        tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_text_tokens = self.window_tokens - tokenizer.num_special_tokens_to_add(
            is_pair=False
        )
        id2label = json.loads(config_bytes)["id2label"]
        classes = np.array(
            [id2label[str(index)] for index in range(len(id2label))], object
        )

        def encode_windows(text: str) -> list[list[int]]:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            encoding.truncate(max_text_tokens)
            return [
                tokenizer.post_process(chunk).ids
                for chunk in (encoding, *encoding.overflowing)
            ]

        def predict(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            windows = [
                (index, ids)
                for index, text in enumerate(texts)
                for ids in encode_windows(text)
            ]
            # Batch windows of similar length together to minimize padding.
            windows.sort(key=lambda window: len(window[1]))
            logit_sums = np.zeros((len(texts), len(classes)))
            lengths = np.zeros((len(texts), 1))
            for start in range(0, len(windows), self.windows_per_call):
                text_indices, sequences = zip(
                    *windows[start : start + self.windows_per_call]
                )
                window_sizes = np.array([[max(len(ids), 1)] for ids in sequences])
                np.add.at(
                    logit_sums,
                    list(text_indices),
                    _logits(model, sequences) * window_sizes,
                )
                np.add.at(lengths, list(text_indices), window_sizes)
            logits = logit_sums / lengths
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            return classes[logits.argmax(axis=1)], 1 / exp_logits.sum(axis=1)

        return predict

    def _read(self, filename: str) -> bytes:
        filesystem, path = fs.FileSystem.from_uri(self.folder)
        with filesystem.open_input_stream(f"{path}/{filename}") as stream:
            return stream.read()


def _logits(model, sequences: tuple[list[int], ...]) -> np.ndarray:
    lengths = np.array([len(ids) for ids in sequences])
    mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
    ids = np.zeros(mask.shape, np.int64)
    ids[mask] = np.concatenate(sequences)
    feeds = {
        "input_ids": ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(ids),
    }
    return model.run(
        None, {node.name: feeds[node.name] for node in model.get_inputs()}
    )[0]
