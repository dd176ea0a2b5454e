"""Detect private keys and signed tokens by validating the structure of decoded bytes.

Once encoded, public keys, certificates, digests and other binary data look just as random as
secrets, but they either parse as a different format or fail to parse.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

# One-character symbol for each DER tag used in keys.
_DER_TAG_SYMBOLS = {
    0x02: "I",  # integer
    0x03: "B",  # bit string
    0x04: "O",  # octet string
    0x06: "D",  # object identifier
    0x30: "S",  # sequence
    0x81: "1",  # optional context-specific fields [0] and [1]
    0xA0: "0",
    0xA1: "1",
}
_DER_CONSTRUCTED_BIT = 0x20
_MAX_DER_DEPTH = 16
# Encoded prefix of the OIDs under 1.2.840.113549.1, the PKCS arc.
_PKCS_OID_PREFIX = bytes.fromhex("2a864886f70d01")

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY_TAG = 5

# Signature sizes in bytes by JSON Web Algorithm. RSA signatures are as long as their key.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{scheme}S{bits}": range(64, 2049)
        for scheme in "RP"
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except binascii.Error:
        return b""


def is_private_key(content: bytes) -> bool:
    """Return whether the bytes are a complete private key in DER, OpenSSH, OpenPGP or JWK format."""
    checks = _is_der_key, _is_openssh_key, _is_pgp_key, _is_private_jwk
    return any(check(content) for check in checks)


def count_jwt_parts(parts: list[str]) -> int:
    """Return how many leading dot-separated parts form a signed or encrypted JWT, or 0 if none."""
    header = _parse_json_object(decode_base64(parts[0]))
    if not isinstance(algorithm := header.get("alg"), str):
        return 0
    sizes = [len(decode_base64(part)) for part in parts]
    if "enc" in header:
        return (
            5
            if len(sizes) >= 5 and sizes[2] >= 12 and sizes[3] and sizes[4] >= 16
            else 0
        )
    is_signed = (
        len(sizes) >= 3 and sizes[1] and sizes[2] in _SIGNATURE_BYTES.get(algorithm, ())
    )
    return 3 if is_signed else 0


def _parse_der_elements(
    content: bytes, depth: int = 0
) -> list[tuple[str, bytes | list]]:
    """Parse DER elements recursively. Raise ``ValueError`` unless they fill each level exactly."""
    elements, offset = [], 0
    while offset < len(content):
        tag, length = content[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            num_length_bytes = length - 0x80
            length = int.from_bytes(content[offset : offset + num_length_bytes])
            offset = offset + num_length_bytes
            if length < 0x80:
                raise ValueError("a length is not in its shortest form")
        if offset + length > len(content) or depth > _MAX_DER_DEPTH:
            raise ValueError("an element runs beyond its parent")
        value = content[offset : offset + length]
        offset = offset + length
        value = (
            _parse_der_elements(value, depth + 1)
            if tag & _DER_CONSTRUCTED_BIT
            else value
        )
        elements.append((_DER_TAG_SYMBOLS.get(tag, "?"), value))
    return elements


def _is_der_key(content: bytes) -> bool:
    try:
        ((outer_tag, elements),) = _parse_der_elements(content)
    except ValueError:
        return False
    if outer_tag != "S" or len(elements) < 2:
        return False
    tag_sequence = "".join(symbol for symbol, _ in elements)
    (_, first), (_, second), *_ = elements
    if tag_sequence == "SO":  # Encrypted PKCS #8.
        return _get_leading_oid(first).startswith(_PKCS_OID_PREFIX)
    if re.fullmatch("ISO0?1?", tag_sequence):  # PKCS #8.
        return first in (b"\0", b"\1") and bool(_get_leading_oid(second))
    if re.fullmatch("ISS?", tag_sequence):  # PKCS #12 keystore.
        return first == b"\3" and _get_leading_oid(second).startswith(_PKCS_OID_PREFIX)
    if re.fullmatch("IO0?1?", tag_sequence):  # Elliptic-curve private key.
        return first == b"\1" and len(second) >= 20
    is_rsa_or_dsa = re.fullmatch("I{9}S?|I{6}", tag_sequence) is not None
    return is_rsa_or_dsa and first in (b"\0", b"\1") and len(second) >= 32


def _get_leading_oid(elements: list) -> bytes:
    return elements[0][1] if elements and elements[0][0] == "D" else b""


def _is_openssh_key(content: bytes) -> bool:
    """Check the OpenSSH layout: cipher, KDF, KDF options, key count, public keys, private section."""
    if not content.startswith(_OPENSSH_MAGIC):
        return False

    def skip_fields(offset: int, count: int) -> int:
        for _ in range(min(count, len(content))):
            offset += 4 + int.from_bytes(content[offset : offset + 4])
        return offset

    offset = skip_fields(len(_OPENSSH_MAGIC), 3)
    num_keys = int.from_bytes(content[offset : offset + 4])
    return num_keys > 0 and skip_fields(offset + 4, num_keys + 1) == len(content)


def _is_pgp_key(content: bytes) -> bool:
    """Check that the content is a v4-v6 secret-key packet followed only by complete packets."""
    offset = 0
    while offset + 3 <= len(content) and content[offset] & 0x80:
        header, octet1, octet2 = content[offset : offset + 3]
        if not header & 0x40:
            tag = header >> 2 & 0x0F
            body_start = offset + 1 + (1 << (header & 3))
            length = int.from_bytes(content[offset + 1 : body_start])
        elif octet1 < 192:
            tag = header & 0x3F
            body_start = offset + 2
            length = octet1
        elif octet1 < 224:
            tag = header & 0x3F
            body_start = offset + 3
            length = (octet1 - 192 << 8) + octet2 + 192
        else:
            tag = header & 0x3F
            body_start = offset + 6
            length = int.from_bytes(content[offset + 2 : offset + 6])
        is_supported_version = content[body_start : body_start + 1] in (
            b"\4",
            b"\5",
            b"\6",
        )
        if offset == 0 and not (
            tag == _PGP_SECRET_KEY_TAG and is_supported_version and length >= 64
        ):
            return False
        offset = body_start + length
    return 0 < offset == len(content)


def _is_private_jwk(content: bytes) -> bool:
    jwk = _parse_json_object(content)
    return "kty" in jwk and ("d" in jwk or "k" in jwk)


def _parse_json_object(content: bytes) -> dict:
    try:
        return json.loads(content.decode()) if content.lstrip().startswith(b"{") else {}
    except (ValueError, RecursionError):
        return {}
