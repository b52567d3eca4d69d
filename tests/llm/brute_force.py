"""Plain restatements of the corpus operators for small tables, quadratic and without Spark."""

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def near_groups(docs):
    """{position: (number of shingles, component, kept)} for ``[(doc_id, text)]``."""
    sets = []
    for _, text in docs:
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if common and 100 * common >= 75 * (len(one) + len(sets[j]) - common):
                group[root(i)] = root(j)
    lowest = {}
    for i, (key, _) in enumerate(docs):
        lowest[root(i)] = min(lowest.get(root(i), key), key)
    return [(key, len(sets[i]), lowest[root(i)], key == lowest[root(i)]) for i, (key, _) in enumerate(docs)]


def kept_bytes(docs, length=50):
    """[(doc_id, bytes, removed, spans, digest)]: without strings of texts with a smaller id."""
    data = [(key, (text or "").encode()) for key, text in docs]
    first = {}
    for key, body in data:
        for i in range(len(body) - length + 1):
            part = body[i:i + length]
            first[part] = min(first.get(part, key), key)
    out = []
    for key, body in data:
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if first[body[i:i + length]] < key:
                gone[i:i + length] = b"\1" * length
        spans = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(b for b, g in zip(body, gone) if not g)
        out.append((key, len(body), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def kept_words(docs, length=35):
    """[(doc_id, words, removed, digest)]: without windows that occur twice or more."""
    windows = Counter(tuple(w[i:i + length]) for w in (words(t) for _, t in docs) for i in range(len(w) - length + 1))
    out = []
    for key, text in docs:
        found = words(text)
        gone = [False] * len(found)
        for i in range(len(found) - length + 1):
            if windows[tuple(found[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        kept = " ".join(w for w, g in zip(found, gone) if not g)
        out.append((key, len(found), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def text_measures(text):
    """(words, characters in words, symbols, repeated lines, repeated words, failed)."""
    found, text = words(text), text or ""
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    count, gone = Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            gone.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if words(line)]
    n = len(found)
    return (n, sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(gone),
            n < 20 or 100 * len(gone) > 30 * n)


FORMS = (("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
         ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32))


def secrets(text):
    """(counts per form, digest of the spans)."""
    spans = [(m.start(), order, m.end()) for order, (_, pattern, group, least) in enumerate(FORMS)
             for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least]
    joined = ",".join(f"{FORMS[order][0]}:{start}:{end}" for start, order, end in sorted(spans))
    return (*(sum(o == order for _, o, _ in spans) for order in range(3)), hashlib.sha256(joined.encode()).hexdigest())
