"""What the operators should find, worked out document by document in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

SPACE = " \t\n\x0b\x0c\r"
FOLD = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def url_verdict(url, rules):
    """host, path, rule and the rule's action."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = host.translate(FOLD)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.action


def without_shared_lines(docs, min_docs):
    """docs: (doc_id, text). Returns (doc_id, lines, dropped lines, hash of the rest)."""
    where = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(FOLD)
    for doc in docs:
        for line in (doc[1] or "").split("\n"):
            where[key(line)].add(doc)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(where[key(x)]) < min_docs]
        out.append((doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return out


def ngram_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def near_duplicates(docs, size, percent):
    """docs: (doc_id, text). Returns (doc_id, set size, smallest id that links reach)."""
    sets = [ngram_set(text, size) for _, text in docs]
    parent = list(range(len(docs)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= percent * (len(a) + len(b) - both):
                    parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return [(doc_id, len(sets[i]), least.get(root(i))) for i, (doc_id, _) in enumerate(docs)]


def contamination(docs, items, window):
    """Returns (doc_id, words, words hit, items found, hash of their ids)."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    windows = defaultdict(set)
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[i : i + window])].add(str(item_id))
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        w = words(text)
        hit, found = set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        out.append((doc_id, len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    return out


def _luhn(digits):
    twice = [int(c) for c in digits[-2::-2]]
    return (sum(int(c) for c in digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in twice)) % 10 == 0


def personal_data(text):
    """(start, kind, end) of the base kinds."""
    digits = lambda x: re.sub("[^0-9]", "", x)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: max(map(int, x.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and _luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15),
    }
    found = [(m.start(), k, kind, m.end()) for k, (kind, (p, ok)) in enumerate(kinds.items()) for m in re.finditer(p, text or "") if ok(m[0])]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def stored_ids(docs, tokenizer, end_id):
    """Returns (doc_id, ids before, ids, their checksum) in the order of doc_id and, within it, of the given rows."""
    out, start = [], 0
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        out.append((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    return out


def maximal_conversations(turns):
    """turns: (conv_id, turn, role, text). Returns conv_id to its turns for those no other one continues."""
    logged = defaultdict(set)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            logged[conv_id].add((turn is not None, turn or 0, role or "user", text or ""))
    talks = {c: [x[2:] for x in sorted(t)] for c, t in logged.items()}
    covered = lambda c, t: any(len(o) > len(t) and o[: len(t)] == t or o == t and d < c for d, o in talks.items())
    return {c: t for c, t in talks.items() if not covered(c, t)}


def merkle_proofs(docs):
    """docs: (doc_id, source, lang, n_chars, text). Returns (doc_id, leaf, subroot, root, hash of the siblings, root found, whether it fits)."""
    digest = lambda *parts: sha("".join(parts))
    leaf = lambda *row: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    def climb(leaves):
        """The root, and for each leaf the siblings on its way with their side."""
        paths, at = [[] for _ in leaves], list(range(len(leaves)))
        while len(leaves) > 1:
            for path, i in zip(paths, at):
                path.append((i % 2, leaves[i ^ 1] if i ^ 1 < len(leaves) else ""))
            leaves, at = [digest(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)], [i // 2 for i in at]
        return leaves[0], paths

    groups = defaultdict(list)
    for row in docs:
        groups[row[2] is not None, row[2] or ""].append((row[0] is not None, row[0] or 0, leaf(*row), row))
    trees = [(sorted(groups[g], key=lambda r: r[:3])) for g in sorted(groups, key=lambda g: (g[0], g[1].encode()))]
    climbed = [climb([r[2] for r in tree]) for tree in trees]
    root, tops = climb([c[0] for c in climbed])
    out = []
    for tree, (subroot, paths), top in zip(trees, climbed, tops):
        for (*_, digest_, row), path in zip(tree, paths):
            seen = digest_
            if row[0] is not None and row[3] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0:
                seen = leaf(*row[:3], row[3] + 1, row[4])
            for is_right, beside in path + top:
                seen = digest(beside, seen) if is_right else digest(seen, beside)
            out.append((row[0], digest_, subroot, root, sha("".join(s for _, s in path + top)), seen, seen == root))
    return out


def best_matches(docs, items, k):
    """docs and items: (id, text). Returns (item_id, rank, doc_id, score)."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, c, c.total()) for doc_id, c in counted if c]
    n_docs, n_terms, df = len(counted), sum(n for *_, n in counted), Counter(t for _, c, _ in counted for t in c)
    asked = defaultdict(set)
    for item_id, text in items:
        asked[item_id].update(terms(text))
    out = []
    for item_id, words in asked.items():
        scores = []
        for doc_id, c, n in counted:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words if w in c)
            scores.append((-score, doc_id is None, doc_id))
        best = [s for s in sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0)) if s[0] < 0][:k]
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return out
