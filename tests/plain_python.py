"""Plain-Python statements of job results, row by row, for brute-force comparison."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from urllib.parse import unquote_plus

import pyarrow.parquet as pq

PLACEHOLDERS = "'-','?','无牌','00000000','XXXXXXX','11111111','0','车牌','未知','未识别','无车牌'"
CONTROL = "".join(chr(i) for i in range(33))


def rows(data_dir, table, cols=None):
    return pq.read_table(f"{data_dir}/{table}.parquet", columns=cols).to_pylist()


def blank(s):
    return all(ord(c) <= 32 for c in s)


def java_split(s, sep=" "):
    if s is None:
        return []
    parts = s.split(sep)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if s != "" and parts == [""]:
        return []
    return parts


def plates(data_dir):
    return [r["hphm"].decode("utf-8", "replace") if r["hphm"] is not None else None
            for r in rows(data_dir, "passages", ["hphm"])]


def top_plates(data_dir, k=10):
    c = Counter(p for p in plates(data_dir) if p is not None and not blank(p))
    top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:k]
    return [(i + 1, p, n) for i, (p, n) in enumerate(top)]


def plate_counts_by_plate(data_dir, k=10):
    c = Counter(p for p in plates(data_dir) if p is not None and not blank(p))

    def key(p):
        t = java_split(p)
        first = t[0] if t else None
        second = t[1] if len(t) > 1 else None
        return (_Desc(first), (second is not None, second or ""), p)
    top = sorted(c.items(), key=lambda kv: key(kv[0]))[:k]
    return [(i + 1, p, n) for i, (p, n) in enumerate(top)]


class _Desc:
    def __init__(self, v):
        self.v = v

    def __lt__(self, o):
        if self.v is None or o.v is None:
            return self.v is not None and o.v is None
        return self.v > o.v

    def __eq__(self, o):
        return self.v == o.v


def valid_plate_counts(data_dir):
    c = Counter(p for p in plates(data_dir) if p is not None and p != "" and p not in PLACEHOLDERS)
    return list(c.items())


def parse_object(payload):
    if payload is None or not payload.lstrip().startswith("{"):
        return None
    try:
        v = json.loads(payload)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def strict_int(s, bits=64):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(1 << (bits - 1)) <= v < (1 << (bits - 1)) else None


def traffic_by_checkpoint(data_dir):
    c = Counter()
    for r in rows(data_dir, "passage_msgs"):
        o = parse_object(r["payload"])
        if o is None:
            continue
        h = as_text(o.get("HPHM"))
        if h is None or h == "" or h in PLACEHOLDERS:
            continue
        c[as_text(o.get("PUID")) or ""] += 1
    return list(c.items())


def face_cities(data_dir):
    out = []
    for r in rows(data_dir, "face_msgs"):
        o = parse_object(r["payload"])
        if o is None:
            continue
        addr = o.get("addr")
        city = as_text(addr.get("city")) if isinstance(addr, dict) else None
        out.append((r["msg_id"], as_text(o.get("name")), city))
    return out


def face_age(o):
    v = o.get("age")
    a = strict_int(as_text(v), 32) if v is not None else None
    return a if a is not None else 0


def teen_faces(data_dir):
    out = []
    for r in rows(data_dir, "face_msgs"):
        o = parse_object(r["payload"])
        if o is not None and 13 <= face_age(o) <= 19:
            out.append((r["msg_id"], as_text(o.get("name")), face_age(o)))
    return out


def face_alerts(data_dir):
    best = {}
    for r in rows(data_dir, "face_msgs"):
        o = parse_object(r["payload"])
        if o is None or face_age(o) <= 20:
            continue
        t = r["arrived_at"].astimezone(timezone.utc)
        start = int(t.timestamp() // 10) * 10
        cand = (t, r["msg_id"], as_text(o.get("name")), face_age(o))
        if start not in best or cand[:2] < best[start][:2]:
            best[start] = cand
    return [(datetime.fromtimestamp(s, timezone.utc).replace(tzinfo=None), c[1], c[2], c[3]) for s, c in best.items()]


def sightings(data_dir, per_batch=True):
    c = Counter()
    for r in rows(data_dir, "capture_msgs"):
        o = parse_object(r["payload"])
        if o is None:
            continue
        cam = as_text(o.get("cameraId")) or ""
        t = o.get("captureTime")
        secs = 0 if t is None else strict_int(as_text(t))
        if secs is None:
            continue
        day = datetime.fromtimestamp(secs, timezone.utc).strftime("%m%d") if secs >= 0 else \
            (datetime(1970, 1, 1, tzinfo=timezone.utc) + __import__("datetime").timedelta(seconds=secs)).strftime("%m%d")
        faces = o.get("captureFaces")
        if not isinstance(faces, list):
            continue
        batch = int(r["arrived_at"].timestamp() // 100) * 100
        for f in faces:
            vids = f.get("vids") if isinstance(f, dict) else None
            if not isinstance(vids, list):
                continue
            for v in vids:
                if v is None:
                    continue
                key = (datetime.fromtimestamp(batch, timezone.utc).replace(tzinfo=None), as_text(v), cam, day)
                c[key if per_batch else key[1:]] += 1
    return [(*k, n) for k, n in c.items()]


def parse_click_events(data_dir):
    out = []
    for r in rows(data_dir, "click_msgs", ["msg_id", "payload"]):
        if r["payload"] is None:
            continue
        for pos, piece in enumerate(r["payload"].split(" ")):
            if piece == "":
                continue
            o = parse_object(piece)
            if o is None or o.get("Data") is None:
                continue
            data = as_text(o["Data"])
            if re.search(r"%(?![0-9a-fA-F]{2})", data):
                continue
            try:
                decoded = unquote_plus(data, errors="strict")
            except UnicodeDecodeError:
                continue
            f = decoded.split("=")
            if len(f) < 2:
                continue
            parts = java_split(f[1], ":")
            if len(parts) != 2:
                continue
            a, g = strict_int(parts[0]), strict_int(parts[1])
            if a is None or g is None:
                continue
            ts = o.get("TimeStamp")
            out.append((r["msg_id"], pos, a, g, strict_int(as_text(ts)) if ts is not None else None))
    return out


def latest_history(data_dir):
    best = {}
    for r in rows(data_dir, "user_trace"):
        key = (r["mtime"] or "", r["id"])
        if r["account_id"] not in best or key > best[r["account_id"]][0]:
            best[r["account_id"]] = (key, r)
    out = {}
    for a, (_, r) in best.items():
        goods = []
        for p in (r["goods_ids"] or "").split(","):
            v = strict_int(p.strip(CONTROL))
            if v is not None:
                goods.append(v)
        out[a] = goods
    return out


def prepared_ratings(data_dir):
    best = {}
    for r in rows(data_dir, "ratings"):
        if r["rating"] is None:
            continue
        k = (r["account_id"], r["goods_id"])
        v = (r["rated_at"], r["rating"])
        if k not in best or v > best[k]:
            best[k] = v
    return {k: v[1] for k, v in best.items()}


def ranking_metrics(data_dir):
    hist = latest_history(data_dir)
    liked = defaultdict(set)
    for (a, g), r in prepared_ratings(data_dir).items():
        if r >= 4:
            liked[a].add(g)
    users = [a for a, g in hist.items() if g]
    out = {}
    for k in (1, 3, 5):
        p, n = [], []
        for a in users:
            lst = list(dict.fromkeys(hist[a]))
            rel = liked.get(a, set())
            if not rel:
                p.append(0.0)
                n.append(0.0)
                continue
            p.append(sum(1 for x in lst[:k] if x in rel) / k)
            dcg = sum(1 / math.log2(i + 2) for i, x in enumerate(lst[:k]) if x in rel)
            idcg = sum(1 / math.log2(i + 2) for i in range(min(k, len(rel))))
            n.append(dcg / idcg)
        out[("precision", k)] = sum(p) / len(p)
        out[("ndcg", k)] = sum(n) / len(n)
    aps = []
    for a in users:
        lst = list(dict.fromkeys(hist[a]))
        rel = liked.get(a, set())
        if not rel:
            aps.append(0.0)
            continue
        hits, s = 0, 0.0
        for i, x in enumerate(lst):
            if x in rel:
                hits += 1
                s += hits / (i + 1)
        aps.append(s / len(rel))
    out[("map", None)] = sum(aps) / len(aps)
    return [(m, k, v) for (m, k), v in out.items()]


def multilabel_metrics(data_dir):
    hist = latest_history(data_dir)
    liked = defaultdict(set)
    for (a, g), r in prepared_ratings(data_dir).items():
        if r >= 4:
            liked[a].add(g)
    users = [a for a in hist if hist[a] and liked.get(a)]
    P = {a: set(hist[a]) for a in users}
    T = {a: liked[a] for a in users}
    n = len(users)
    labels = set().union(*P.values(), *T.values())
    inter = {a: len(P[a] & T[a]) for a in users}
    m = {
        "precision": sum(inter[a] / len(P[a]) for a in users) / n,
        "recall": sum(inter[a] / len(T[a]) for a in users) / n,
        "f1": sum(2 * inter[a] / (len(P[a]) + len(T[a])) for a in users) / n,
        "accuracy": sum(inter[a] / len(P[a] | T[a]) for a in users) / n,
        "hamming_loss": sum(len(P[a]) + len(T[a]) - 2 * inter[a] for a in users) / (n * len(labels)),
        "subset_accuracy": sum(1 for a in users if P[a] == T[a]) / n,
    }
    si, sp, st = sum(inter.values()), sum(len(P[a]) for a in users), sum(len(T[a]) for a in users)
    m["micro_precision"], m["micro_recall"] = si / sp, si / st
    m["micro_f1"] = 2 * m["micro_precision"] * m["micro_recall"] / (m["micro_precision"] + m["micro_recall"])
    return list(m.items())


def neighbours(data_dir):
    out = {}
    num = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    for r in rows(data_dir, "item_neighbours"):
        d = {}
        for piece in (r["neighbours"] or "").split(","):
            kv = piece.strip(CONTROL).split(":")
            if len(kv) != 2:
                continue
            k = strict_int(kv[0])
            if k is None or not num.fullmatch(kv[1]):
                continue
            d.setdefault(k, float(kv[1]))
        out[r["goods_id"]] = d
    return out


def item_cf(data_dir, clicks=None):
    hist = {a: set(g) for a, g in latest_history(data_dir).items()}
    nb = neighbours(data_dir)
    clicks = clicks if clicks is not None else {(c[2], c[3]) for c in parse_click_events(data_dir)}
    out = []
    for (u, g) in set(clicks):
        if u not in hist:
            continue
        scored = []
        for c in nb.get(g, {}):
            nc = nb.get(c, {})
            total = sum(nc.values())
            if not nc or total == 0:
                continue
            scored.append((sum(s * (0.2 if j in hist[u] else 0.1) for j, s in nc.items()) / total, c))
        scored.sort(key=lambda t: (-round(t[0], 12), t[1]))
        out += [(u, g, c, s, i + 1) for i, (s, c) in enumerate(scored)]
    return out


def realtime_recommendations(data_dir):
    arrivals = {r["msg_id"]: r["arrived_at"] for r in rows(data_dir, "click_msgs", ["msg_id", "arrived_at"])}
    lists = defaultdict(list)
    for u, g, c, s, rank in item_cf(data_dir):
        lists[(u, g)].append((rank, c))
    best = {}
    for msg, pos, a, g, _ in parse_click_events(data_dir):
        if not lists.get((a, g)):
            continue
        key = (arrivals[msg], msg, pos)
        if a not in best or key > best[a][0]:
            best[a] = (key, g)
    return [(a, g, ",".join(str(c) for _, c in sorted(lists[(a, g)]))) for a, (_, g) in best.items()]


def checkpoint_hourly_traffic(data_dir):
    c = Counter()
    for r in rows(data_dir, "passage_msgs"):
        o = parse_object(r["payload"])
        if o is None:
            continue
        h = as_text(o.get("HPHM"))
        if h is None or h == "" or h in PLACEHOLDERS:
            continue
        t = as_text(o.get("GCSJ"))
        if t is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
            continue
        try:
            ts = datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        c[(as_text(o.get("PUID")) or "", ts.replace(minute=0, second=0))] += 1
    return [(*k, n) for k, n in c.items()]


def sliding_word_counts(data_dir):
    c = Counter()
    for r in rows(data_dir, "text_msgs", ["arrived_at", "payload"]):
        t = r["arrived_at"].timestamp()
        last = int(t // 2) * 2
        for w in java_split(r["payload"]):
            for start in (last - 4, last - 2, last):
                c[(datetime.fromtimestamp(start, timezone.utc).replace(tzinfo=None), w.lower())] += 1
    return [(*k, n) for k, n in c.items()]


def checkpoint_daily_plates(data_dir):
    seen = {}
    for r in rows(data_dir, "passages", ["clxxbh", "hphm", "puid", "pass_time"]):
        seen.setdefault(r["clxxbh"], r)
    plates, passages = defaultdict(set), Counter()
    for r in seen.values():
        if r["hphm"] is None:
            continue
        text = r["hphm"].decode("utf-8", "replace")
        if text == "" or text in PLACEHOLDERS:
            continue
        key = (r["puid"], r["pass_time"].astimezone(timezone.utc).date())
        plates[key].add(r["hphm"])
        passages[key] += 1
    return [(k[0], k[1], len(v), passages[k]) for k, v in plates.items()]


def face_camera_busy_hours(data_dir):
    counts, ids = Counter(), defaultdict(set)
    for r in rows(data_dir, "capture_msgs"):
        o = parse_object(r["payload"])
        if o is None:
            continue
        cam = as_text(o.get("cameraId")) or ""
        t = o.get("captureTime")
        secs = 0 if t is None else strict_int(as_text(t))
        faces = o.get("captureFaces")
        if secs is None or not isinstance(faces, list):
            continue
        hour = datetime(1970, 1, 1) + __import__("datetime").timedelta(seconds=(secs // 3600) * 3600)
        for f in faces:
            vids = f.get("vids") if isinstance(f, dict) else None
            for v in vids if isinstance(vids, list) else []:
                if v is not None:
                    counts[(cam, hour)] += 1
                    ids[(cam, hour)].add(as_text(v))
    return [(k[0], k[1], n, len(ids[k])) for k, n in counts.items()]


def goods_click_counts(data_dir):
    counts, accounts = Counter(), defaultdict(set)
    for _, _, a, g, ms in parse_click_events(data_dir):
        if ms is None:
            continue
        hour = datetime(1970, 1, 1) + __import__("datetime").timedelta(seconds=(ms // 3_600_000) * 3600)
        counts[(g, hour)] += 1
        accounts[(g, hour)].add(a)
    return [(k[0], k[1], n, len(accounts[k])) for k, n in counts.items()]
