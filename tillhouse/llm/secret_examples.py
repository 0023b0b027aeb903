"""Synthetic training data for the secret tagger: random credentials and hard negatives embedded in corpus text.

Real secrets must never be stored as training data, and a corpus has no labels for them. Every value here is randomly
generated to match a common credential format.
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence
from typing import NamedTuple

HEX = "0123456789abcdef"
DIGITS = string.digits
LOWER = string.ascii_lowercase
UPPER = string.ascii_uppercase
ALPHANUMERIC = LOWER + UPPER + DIGITS

# Config keys that typically hold credentials, and keys that hold other settings.
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "db_password",
    "secret",
    "client_secret",
    "secret_key",
    "token",
    "access_token",
    "auth_token",
    "api_key",
    "apikey",
    "x-api-key",
    "private_key",
    "credentials",
    "auth",
)
NON_SECRET_NAMES = (
    "id",
    "request_id",
    "commit",
    "checksum",
    "sha256",
    "etag",
    "version",
    "name",
    "user",
    "host",
    "port",
    "path",
    "file",
    "timeout",
    "order",
    "build",
    "class",
)
# Key-value syntax of common file formats, and other contexts in which credentials appear.
ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}='{value}'",
    "{name}: {value}",
    '"{name}": "{value}",',
    "--{name} {value}",
    "export {name}={value}",
    "?{name}={value}&page=2",
)
CREDENTIAL_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://admin:{value}@db.example.com/shop",
    "https://deploy:{value}@example.com/app.git",
)
# Publicly documented access token prefixes.
TOKEN_PREFIXES = ("ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")
# Fallback context for an empty corpus. Also provides examples of the key names above in ordinary prose.
PLAIN_WORDS = """Please keep your password secret and never share a token with anyone. The key to understanding
internationalization is patience, documentation and Responsibility. A password must be changed every 90 days.""".split()


class Example(NamedTuple):
    """A training text and the byte range of its secret. `start` equals `end` for a negative example."""

    text: bytes
    start: int
    end: int


def training_examples(texts: Sequence[str], count: int, seed: int = 0) -> list[Example]:
    """Generate `count` examples, each with one secret or hard negative inserted into a short excerpt from `texts`."""
    rng = random.Random(seed)
    passages = [words for text in texts if (words := text.split())] or [PLAIN_WORDS]
    examples = []
    for _ in range(count):
        is_secret = rng.random() < 0.45
        template, value = (
            _random_secret(rng) if is_secret else _random_hard_negative(rng)
        )
        words = PLAIN_WORDS if rng.random() < 0.1 else rng.choice(passages)
        insert_at = rng.randint(0, len(words))
        separator = rng.choice("   \n")
        left_context = (
            " ".join(words[max(insert_at - rng.randint(0, 16), 0) : insert_at])
            + separator
        )
        right_context = separator + " ".join(
            words[insert_at : insert_at + rng.randint(0, 16)]
        )
        prefix, suffix = template.split("{value}")
        start = len((left_context + prefix).lstrip().encode())
        line = (left_context + prefix + value + suffix + right_context).strip()
        examples.append(Example(line.encode(), start, start + len(value) * is_secret))
    return examples


def _random_secret(rng: random.Random) -> tuple[str, str]:
    rand_str = _random_string_generator(rng)
    prefixed_secrets = [
        rng.choice(TOKEN_PREFIXES) + rand_str(ALPHANUMERIC, 24, 48),
        rng.choice(["AKIA", "ASIA"]) + rand_str(UPPER + DIGITS, 16, 16),
        f"eyJ{rand_str(ALPHANUMERIC, 16, 36)}.eyJ{rand_str(ALPHANUMERIC, 24, 80)}.{rand_str(ALPHANUMERIC, 27, 43)}",
    ]
    generic_secrets = [
        rand_str(HEX, 12, 64),
        rand_str(ALPHANUMERIC, 10, 48),
        rand_str(ALPHANUMERIC, 4, 20)
        + rng.choice("+/-_")
        + rand_str(ALPHANUMERIC, 8, 24),
        rand_str(LOWER, 4, 9).title()
        + rng.choice(["", "!", "#", "_"])
        + rand_str(DIGITS, 1, 4)
        + rand_str(LOWER, 0, 3),
    ]
    template_draw = rng.random()
    if template_draw < 0.2:
        return "{value}", rng.choice(prefixed_secrets)
    template = (
        rng.choice(CREDENTIAL_TEMPLATES)
        if template_draw < 0.35
        else _random_assignment(rng, SECRET_NAMES)
    )
    return template, rng.choice(prefixed_secrets + 2 * generic_secrets)


def _random_hard_negative(rng: random.Random) -> tuple[str, str]:
    rand_str = _random_string_generator(rng)
    if rng.random() < 0.15:
        return _random_assignment(rng, SECRET_NAMES), rng.choice(
            ["None", "null", "true", "${SECRET}", "get_token()"]
        )
    values = [
        rand_str(DIGITS, 1, 20),
        rand_str(HEX, 7, 64),
        "-".join(rand_str(HEX, length, length) for length in (8, 4, 4, 4, 12)),
        ".".join(rand_str(DIGITS, 1, 3) for _ in range(rng.randint(2, 4))),
        f"+{rand_str(DIGITS, 1, 2)} ({rand_str(DIGITS, 3, 3)}) {rand_str(DIGITS, 3, 3)}-{rand_str(DIGITS, 4, 4)}",
        f"{rand_str(LOWER, 3, 8)}.{rand_str(LOWER + DIGITS, 1, 6)}@{rand_str(LOWER, 4, 8)}{rand_str(DIGITS, 0, 1)}.example.com",
        f"https://example.com/{rand_str(LOWER, 3, 12)}/{rand_str(LOWER + DIGITS, 3, 12)}.html",
        "".join(word.strip(".,").title() for word in rng.sample(PLAIN_WORDS, 3))
        + rand_str(DIGITS, 0, 2),
        rand_str(UPPER, 3, 24),
    ]
    return (
        _random_assignment(rng, NON_SECRET_NAMES) if rng.random() < 0.5 else "{value}"
    ), rng.choice(values)


def _random_assignment(rng: random.Random, names: Sequence[str]) -> str:
    name = rng.choice(names)
    return rng.choice(ASSIGNMENT_TEMPLATES).replace(
        "{name}", rng.choice([name, name, name.upper()])
    )


def _random_string_generator(rng: random.Random):
    return lambda alphabet, min_length, max_length: "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length))
    )
