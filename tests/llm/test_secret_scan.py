"""Test secret patterns and format validation. All keys and tokens are fakes from random bytes."""

import base64
import json
import random
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakemirror.llm.key_formats import is_private_key
from tests.llm.support import documents

random_bytes = random.Random(0).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = len(content).to_bytes(2).lstrip(b"\0") or b"\0"
    return (
        bytes([tag, *([0x80 + len(length_bytes)] if len(content) > 127 else [])])
        + length_bytes
        + content
    )


def encode_ssh_fields(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


def b64(content):
    return base64.b64encode(content).decode()


def armour(label, content, headers=""):
    body = textwrap.fill(b64(content), 64)
    return f"-----BEGIN {label}-----\n{headers}{body}\n-----END {label}-----"


def make_jwt(header, *parts):
    parts = json.dumps(header).encode(), *parts
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RSA_ALGORITHM = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
RSA_PRIVATE_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(64)) for _ in range(8))
)
RSA_PUBLIC_KEY = encode_der(0x30, RSA_ALGORITHM, encode_der(3, random_bytes(140)))
OPENSSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_fields(b"none", b"none", b"") + b"\0\0\0\1"
)
KEYS = {
    "rsa": RSA_PRIVATE_KEY,
    "pkcs8": encode_der(
        0x30, encode_der(2, b"\0"), RSA_ALGORITHM, encode_der(4, RSA_PRIVATE_KEY)
    ),
    "encrypted": encode_der(0x30, RSA_ALGORITHM, encode_der(4, random_bytes(96))),
    "curve": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "openssh": OPENSSH_HEADER + encode_ssh_fields(random_bytes(51), random_bytes(136)),
    "pgp": b"\x95\x01\x00\x04" + random_bytes(255) + b"\xcd\x04name",
}
ENCODINGS = {
    "armour": lambda key: armour("PRIVATE KEY", key),
    "escaped": lambda key: json.dumps(armour("PRIVATE KEY", key))[1:-1],
    "base64": b64,
    "url_safe": lambda key: base64.urlsafe_b64encode(key).decode().rstrip("="),
    "wrapped": lambda key: textwrap.fill(b64(key), 64),
    "hex": lambda key: key.hex().upper(),
    "colons": lambda key: key.hex(":"),
    "twice": lambda key: b64(armour("PRIVATE KEY", key).encode()),
}
SIGNED_JWT = make_jwt({"alg": "HS256", "typ": "JWT"}, b'{"sub":"1"}', random_bytes(32))
ENCRYPTED_JWT = make_jwt(
    {"alg": "dir", "enc": "A128GCM"},
    b"",
    random_bytes(12),
    random_bytes(9),
    random_bytes(16),
)
CIPHER_HEADERS = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{random_bytes(16).hex().upper()}\n\n"


@given(
    st.sampled_from(list(KEYS.values())),
    st.integers(0, 50),
    st.binary(max_size=4),
    st.integers(0, 600),
)
def test_corrupted_keys_never_raise(key, offset, noise, max_length):
    assert is_private_key(
        (key[:offset] + noise + key[offset + len(noise) :])[:max_length]
    ) in (True, False)
