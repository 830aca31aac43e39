"""Labelled findings that the secret classifier is trained on.

All strings are made up from a seeded random generator: credentials in public
formats, in assignments and in URLs, private keys, and what scanners mistake for them: commit hashes,
identifiers, placeholders, file names, long words, card and phone numbers.
"""

from __future__ import annotations

import random
import string

HEX = "0123456789abcdef"
ALNUM = string.ascii_letters + string.digits
SYLLABLES = "an be con der en fer gra hel in ka lo men nor or pre qui re sta ti un ver wa".split()
FILLER = "the of and in on a to is for with as by it value set see from next".split()

Finding = tuple[str, str, str, str, int]


def labelled_findings(count: int = 4000, seed: int = 11) -> list[Finding]:
    """(candidate, text before, text after, path, 1 for a secret) in equal shares of secrets and others."""
    rng = random.Random(seed)
    pick = lambda letters, n: "".join(rng.choices(letters, k=n))
    word = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
    words = lambda n: " ".join(rng.choice([word(), rng.choice(FILLER)]) for _ in range(n))
    name = lambda: rng.choice(["password", "passwd", "token", "secret", "api_key", "access_key", "auth_token"])
    assign = lambda: name() + rng.choice(["=", " = ", ": ", '="', ' = "'])

    def secret() -> tuple[str, str]:
        return rng.choice([
            lambda: ("AKIA" + pick(string.ascii_uppercase + string.digits, 16), rng.choice(["", "key "])),
            lambda: ("gh" + rng.choice("pousr") + "_" + pick(ALNUM, 36), rng.choice(["", assign()])),
            lambda: ("AIza" + pick(ALNUM + "_-", 35), rng.choice(["", assign()])),
            lambda: ("xoxb-" + pick(string.digits, 12) + "-" + pick(ALNUM, 24), rng.choice(["", assign()])),
            lambda: (pick(HEX, rng.randint(12, 64)), assign()),
            lambda: (pick(ALNUM, rng.randint(10, 48)), assign()),
            lambda: (pick(ALNUM + "!$%&*+-_", rng.randint(10, 30)), assign()),
        ])()

    def other() -> tuple[str, str]:
        return rng.choice([
            lambda: (pick(HEX, 40), rng.choice(["commit ", "sha1 ", "revision ", "parent "])),
            lambda: (pick(HEX, 64), rng.choice(["sha256 ", "digest ", "checksum: "])),
            lambda: ("-".join(pick(HEX, n) for n in (8, 4, 4, 4, 12)), rng.choice(["id ", "uuid=", ""])),
            lambda: (rng.choice(["changeme", "your_api_key_here", "example", "password123", "xxxxxxxxxxxx"]), assign()),
            lambda: ("<" + word() + "_" + word() + ">", assign()),
            lambda: (word() + word() + word() + word() + word(), rng.choice(["", assign()])),
            lambda: ("_".join(word() for _ in range(5)) + str(rng.randint(1, 99)), ""),
            lambda: (word() + "/" + word() + "/" + word() + "-" + str(rng.randint(1, 2020)) + "/" + word(), ""),
            lambda: (pick(string.digits, rng.randint(16, 24)), rng.choice(["", "card ", "order "])),
        ])()

    rows = []
    for k in range(count):
        found, lead = secret() if k % 2 else other()
        folder = rng.choice(["src", "lib", "web", "app", "conf"]) if k % 2 or k % 4 else rng.choice(["tests", "docs", "examples"])
        rows.append((found, f"{words(5)} {lead}", f" {words(4)}", f"{folder}/{word()}", k % 2))

    for k in range(count // 10):
        kind = rng.choice(["RSA PRIVATE KEY", "PRIVATE KEY", "EC PRIVATE KEY", "PGP PRIVATE KEY BLOCK"])
        body = "\n".join(pick(ALNUM + "+/", 64) for _ in range(rng.randint(0, 30)))
        folder = rng.choice(["src", "conf", "tests", "docs"])
        key = f"-----BEGIN {kind}-----\n{body}" + rng.choice(["", f"\n-----END {kind}-----"])
        rows.append((key, f"{words(5)} ", f" {words(4)}", f"{folder}/{word()}", 1))
        scheme = rng.choice(["postgres", "mysql", "https", "redis", "amqp", "mongodb"])
        around = f"{words(3)} {rng.choice(['', 'url=', 'url: '])}{scheme}://", f"@{word()}/{word()} {words(3)}"
        password = rng.choice([word() + word(), pick(ALNUM, rng.randint(6, 24)), word() + pick(string.digits, 3)])
        rows.append((f"{rng.choice([word(), 'admin', 'root', ''])}:{password}", *around, f"{folder}/{word()}", 1))
        placeholder = rng.choice(["user:password", "username:password", "user:pass", "name:secret", "<user>:<password>", "user:xxxxxxxx"])
        rows.append((placeholder, *around, f"{folder}/{word()}", 0))
    return rows
