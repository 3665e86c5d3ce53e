"""Synthetic labelled training data for users who have no reviewed findings of their own yet.

All values are randomly generated; none has ever been a working credential.
"""

import json
import random
import string
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lendlake.files import SharedPath
from lendlake.llm.secrets import DICTIONARY, HARMLESS_NAMES, SECRET_NAMES, read_findings
from lendlake.scratch import scratch_path

EXAMPLES = 4000

_ALPHANUMERIC = string.ascii_letters + string.digits
_SYLLABLES = "th an er in on re ed st ou ing tion ble ly nd sh sch ung ver eau que ment ado os ci ga ia ko".split()
_PLACEHOLDERS = "changeme your_password_here YOUR_API_KEY example-token xxxxxxxxxxxxxxxx ******** $DB_PASSWORD".split()
_PLAIN_PATHS = ["", "news", "crawl7", "forum/thread-12", "src/app.py", "lib/client.js"]
_CONFIG_PATHS = [".env", "deploy/prod.yaml", "config/settings.py"]
_EXAMPLE_PATHS = ["tests/test_login.py", "docs/setup.md", "examples/demo.env"]


def generate_synthetic_findings(
    spark: SparkSession, count: int = EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate labelled findings by cycling through the secret and false-positive generators.

    Each row has a `value`, the text `before` and `after` it, a `path` and an `is_secret` label.
    """
    factory = _Maker(seed)
    generators = [(gen, True) for gen in factory.secrets()] + [
        (gen, False) for gen in factory.look_alikes()
    ]
    lines = []
    for i in range(count):
        gen, is_secret = generators[i % len(generators)]
        path = factory.choice(_PLAIN_PATHS + _CONFIG_PATHS + _EXAMPLE_PATHS)
        lines.append(json.dumps({"path": path, **gen(), "is_secret": is_secret}))
    output_path = scratch_path(spark, "findings")
    SharedPath(spark, output_path).create_text("\n".join(lines))
    return read_findings(spark, output_path)


class _Maker(random.Random):
    def secrets(self) -> list[Callable[[], dict[str, str]]]:
        return [
            lambda: self.anywhere(self.provider_key()),
            lambda: self.in_prose(
                "AKIA" + self.text(string.ascii_uppercase + "234567", 16)
            ),
            lambda: self.anywhere(
                self.text(_ALPHANUMERIC + self.choice(["", "+/", "_-"]), 32, 64)
            ),
            lambda: self.assigned(self.hexadecimal(), SECRET_NAMES),
            lambda: self.assigned(self.text(_ALPHANUMERIC, 10, 40), SECRET_NAMES),
            lambda: self.assigned(
                self.choice([self.uuid(), self.text(_ALPHANUMERIC + "!#$%*?", 8, 24)]),
                SECRET_NAMES,
            ),
            lambda: {
                **self.assigned(self.password(), SECRET_NAMES),
                "path": self.choice(_PLAIN_PATHS + _CONFIG_PATHS),
            },
            lambda: self.in_address(
                self.one_of(
                    self.password(), self.hexadecimal(), self.text(_ALPHANUMERIC, 8, 24)
                )
            ),
        ]

    def look_alikes(self) -> list[Callable[[], dict[str, str]]]:
        return [
            lambda: self.in_prose(
                self.choice([str.upper, str.upper, str.title])(self.word(6, 12))
            ),
            lambda: self.anywhere(self.identifier()),
            lambda: self.anywhere(
                self.choice([str.lower, str.title, str.upper])(self.word(3, 8))
            ),
            lambda: self.assigned(self.choice(_PLACEHOLDERS), SECRET_NAMES),
            lambda: {
                **self.assigned(self.password(), SECRET_NAMES),
                "path": self.choice(_EXAMPLE_PATHS),
            },
            lambda: self.harmless(self.choice([self.hexadecimal(), self.uuid()])),
            lambda: self.harmless(
                self.one_of(
                    self.text(string.digits, 6, 20),
                    self.text(string.digits + "-.", 8, 20),
                )
            ),
            lambda: self.harmless(
                self.choice(
                    [self.password(), f"{self.identifier()}-{self.randrange(3000)}"]
                )
            ),
            lambda: self.assigned(
                self.text(_ALPHANUMERIC + self.choice(["", "+/"]), 8, 64),
                HARMLESS_NAMES,
            ),
            lambda: self.anywhere(self.location()),
        ]

    def one_of(self, *options: Any) -> Any:
        return self.choice(options)

    def text(self, alphabet: str, min_length: int, max_length: int = 0) -> str:
        return "".join(
            self.choices(
                alphabet, k=self.randint(min_length, max(min_length, max_length))
            )
        )

    def word(self, min_syllables: int = 1, max_syllables: int = 4) -> str:
        return "".join(
            self.choices(_SYLLABLES, k=self.randint(min_syllables, max_syllables))
        )

    def hexadecimal(self) -> str:
        return self.text("0123456789abcdef", self.choice([12, 16, 20, 24, 32, 40, 64]))

    def uuid(self) -> str:
        return "-".join(
            self.text("0123456789abcdef", size) for size in (8, 4, 4, 4, 12)
        )

    def password(self) -> str:
        stem = self.choice([self.word(2, 4), self.choice(DICTIONARY) + self.word(1, 1)])
        return (
            self.choice([stem, stem.title()])
            + self.text(string.digits, 1, 4)
            + self.choice(["", "", "!", "#"])
        )

    def identifier(self) -> str:
        words = [
            self.choice([self.choice(DICTIONARY), self.word()])
            for _ in range(self.randint(2, 6))
        ]
        variants = [
            "_".join(words),
            "_".join(words).upper(),
            "-".join(words),
            ".".join(words),
        ]
        return self.choice([*variants, "".join(map(str.title, words))])

    def location(self) -> str:
        parts = [
            self.choice(
                [self.choice(DICTIONARY), self.word(), f"v{self.randrange(30)}"]
            )
            for _ in range(4)
        ]
        return self.choice(["/", "//", f"//{self.word()}.org/"]) + "/".join(parts)

    def provider_key(self) -> str:
        prefixes = [
            "ghp_",
            "glpat-",
            "xoxb-",
            "sk-",
            "sk_live_",
            "AIza",
            "eyJ",
            "-----BEGIN PRIVATE KEY-----\n",
        ]
        return self.choice(prefixes) + self.text(
            _ALPHANUMERIC, 20, self.choice([40, 400])
        )

    def prose(self) -> str:
        return " ".join(
            self.choice([self.word(), self.choice(DICTIONARY)])
            for _ in range(self.randrange(6))
        )

    def in_prose(self, value: str) -> dict[str, str]:
        return {
            "before": f"{self.prose()} ",
            "value": value,
            "after": f" {self.prose()}",
        }

    def in_address(self, value: str) -> dict[str, str]:
        return {
            "before": f"{self.word()}://{self.word()}:",
            "value": value,
            "after": f"@{self.word()}.example.org/",
        }

    def assigned(self, value: str, names: list[str]) -> dict[str, str]:
        name = self.choice([str.lower, str.upper])(
            self.choice(["", f"{self.word()}_"]) + self.choice(names)
        )
        sep = self.choice(["=", " = ", ": "])
        quote = self.choice(["", '"', "'"])
        return {
            "before": f"{self.prose()} {name}{sep}{quote}",
            "value": value,
            "after": f"{quote} {self.prose()}",
        }

    def harmless(self, value: str) -> dict[str, str]:
        return self.anywhere(value, HARMLESS_NAMES)

    def anywhere(self, value: str, names: list[str] = SECRET_NAMES) -> dict[str, str]:
        return self.one_of(
            self.in_prose(value),
            self.assigned(value, names),
            self.assigned(value, [self.word()]),
        )
