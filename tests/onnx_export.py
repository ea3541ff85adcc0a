"""Build a minimal ONNX export for tests. The model looks up and sums per-token weights.

It is not a transformer, but it uses a real tokenizer and has a transformer's inputs and outputs.
"""

import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyarrow import fs
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers, processors

from statmill.functions.sentiment import NEGATIVE, POSITIVE

_SPECIAL_TOKENS = ("[UNK]", "[CLS]", "[SEP]")
# ONNX tensor element type codes.
_FLOAT, _INT64 = 1, 7


def write_export(output_dir: str, weights: Mapping[str, float]) -> None:
    vocabulary = [*_SPECIAL_TOKENS, *sorted(weights)]
    contents = {
        "model.onnx": _encode_model([weights.get(token, 0.0) for token in vocabulary]),
        "tokenizer.json": _tokenizer(vocabulary),
        "config.json": json.dumps(
            {"id2label": {"0": POSITIVE, "1": NEGATIVE}}
        ).encode(),
    }
    filesystem, path = fs.FileSystem.from_uri(str(output_dir))
    filesystem.create_dir(path)
    for name, content in contents.items():
        with filesystem.open_output_stream(f"{path}/{name}") as stream:
            stream.write(content)


def _tokenizer(vocabulary: Sequence[str]) -> bytes:
    ids = {token: index for index, token in enumerate(vocabulary)}
    tokenizer = Tokenizer(models.WordLevel(ids, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"[^\p{L}]+"), "removed")
    tokenizer.post_processor = processors.BertProcessing(
        ("[SEP]", ids["[SEP]"]), ("[CLS]", ids["[CLS]"])
    )
    return tokenizer.to_str().encode()


def _encode_model(weights: Sequence[float]) -> bytes:
    """Serialize a ModelProto using raw protobuf field numbers, since `onnx` is not installed."""
    embeddings = np.outer(weights, [0.5, -0.5]).astype("<f4")
    cast_attr = _encode_message((1, "to"), (3, _FLOAT), (20, 2))
    equation_attr = _encode_message((1, "equation"), (4, "bt,btc->bc"), (20, 3))
    nodes = [
        _encode_message(
            (1, "embeddings"), (1, "input_ids"), (2, "tokens"), (4, "Gather")
        ),
        _encode_message(
            (1, "attention_mask"), (2, "mask"), (4, "Cast"), (5, cast_attr)
        ),
        _encode_message(
            (1, "mask"), (1, "tokens"), (2, "logits"), (4, "Einsum"), (5, equation_attr)
        ),
    ]
    embedding_tensor = _encode_message(
        (1, len(weights)),
        (1, 2),
        (2, _FLOAT),
        (8, "embeddings"),
        (9, embeddings.tobytes()),
    )
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "token_weights"),
        (5, embedding_tensor),
        (11, _encode_value_info("input_ids", _INT64)),
        (11, _encode_value_info("attention_mask", _INT64)),
        (12, _encode_value_info("logits", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(number: int) -> bytes:
    if number < 0x80:
        return bytes([number])
    return bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
