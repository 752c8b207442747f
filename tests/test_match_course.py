"""Match states, item builds and standings over time, compared with plain loops over small tables."""

import datetime as dt
import itertools
import json
from collections import Counter, defaultdict

from arenaflow.plans import analytics as AN
from arenaflow.plans import match as MT
from arenaflow.plans import match_state as MS
from arenaflow.plans import standings as ST
from arenaflow.plans import timeline as TL
from arenaflow.sources.store import RAW_KEYS, raw_schema, read_table
from tests.builders import T0, match, raw_df, timeline


def raw(spark, folder, name):
    return read_table(spark, folder, name, raw_schema(RAW_KEYS[name]))


def test_match_states_equal_a_loop_over_all_events(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines, details = raw(spark, folder, "match_timelines_raw"), raw(spark, folder, "match_details_raw")
    team = {(r.match_id, r.participant_id): r.team_id for r in MT.participant_core(details).collect()}
    won = {r.match_id: r.win for r in MT.normalize_teams(details).where("team_id = 100").collect()}
    gold, events = Counter(), defaultdict(list)
    for r in TL.normalize_participant_frames(lines).select("match_id", "frame_index", "participant_id", "total_gold").collect():
        gold[r.match_id, r.frame_index, team.get((r.match_id, r.participant_id))] += r.total_gold or 0
    for r in TL.normalize_timeline_events(lines).where("timestamp is not null").collect():
        e, kind = json.loads(r.event_json), None
        if r.type == "CHAMPION_KILL":
            kind = ("kills", team.get((r.match_id, e.get("killerId"))))
        elif r.type == "BUILDING_KILL" and e.get("buildingType") == "TOWER_BUILDING":
            kind = ("towers", e.get("teamId"))
        elif r.type == "ELITE_MONSTER_KILL":
            kind = ("monsters", e.get("killerTeamId"))
        events[r.match_id].append((r.timestamp, kind))
    want = set()
    for r in TL.normalize_timeline_frames(lines).where("timestamp is not null").collect():
        so_far = Counter(kind for at, kind in events[r.match_id] if at <= r.timestamp)
        counts = [so_far[k, t] for k in ("kills", "towers", "monsters") for t in (100, 200)]
        want.add((*r, gold[r.match_id, r.frame_index, 100], gold[r.match_id, r.frame_index, 200], *counts, won.get(r.match_id)))
    got = [tuple(r) for r in MS.match_state_timeline(lines, details).collect()]
    assert len(got) == len(want) and set(got) == want and any(r[5] for r in want) and any(r[9] for r in want)


def test_match_states_without_details_events_or_times(spark):
    bare = {"metadata": {"matchId": "M2"}, "info": {"frames": [{"timestamp": 5}, {"timestamp": None}]}}
    late = timeline("M1", [0, 60000], players=2)
    tower = {"timestamp": 60000, "type": "BUILDING_KILL", "buildingType": "TOWER_BUILDING", "teamId": 200}
    late["info"]["frames"][0]["events"] += [tower, tower, {"timestamp": 60001, "type": "CHAMPION_KILL", "killerId": 1}]
    got = MS.match_state_timeline(raw_df(spark, [late, bare]), raw_df(spark, [match("M3", players=2)]))
    nothing = (0,) * 8
    assert sorted(tuple(r) for r in got.collect()) == [
        ("M1", 0, 0, *nothing, None), ("M1", 1, 60000, 0, 0, 0, 0, 0, 2, 0, 0, None), ("M2", 0, 5, *nothing, None),
    ]


def test_item_builds_equal_counting_every_subset(spark, data_dir):
    details = raw(spark, f"{data_dir}/sf0.1", "match_details_raw")
    made_up = []
    for i in range(30):  # three slots hold one item twice, an empty slot and a missing one
        doc = match(f"X{i}", players=2)
        for p in doc["info"]["participants"]:
            p.update(item0=30, item1=4 + i % 3, item2=30, item3=0, item4=100 + i, item5=None, item6=7, win=None if i < 10 else i % 2 == 0)
        made_up.append(doc)
    for table in (details, raw_df(spark, made_up)):
        total, players, wins, decided = Counter(), Counter(), Counter(), Counter()
        for r in MT.normalize_participants(table, []).where("champion_id is not null").collect():
            total[r.champion_id] += 1
            items = sorted({r[f"item{i}"] for i in range(7)} - {None, 0})
            for n in range(2, len(items) + 1):
                for build in itertools.combinations(items, n):
                    key = (r.champion_id, "-".join(map(str, build)))
                    players[key] += 1
                    wins[key] += r.win is True
                    decided[key] += r.win is not None
        want = {
            (*k, n, n / total[k[0]], wins[k] / decided[k] if decided[k] else None) for k, n in players.items() if n >= 2 and 20 * n >= total[k[0]]
        }
        got = [tuple(r) for r in AN.item_build_patterns(table).collect()]
        assert want and len(got) == len(want) and set(got) == want


PAGES = "region string, queue string, tier string, division string, page long, fetched_at timestamp, status_code long, body string"


def entry(points, puuid="a", queue="Q", **more):
    return {"puuid": puuid, "queueType": queue, "tier": "GOLD", "rank": "I", "leaguePoints": points, "wins": 1, "losses": 1, **more}


def at(day):
    return T0 + dt.timedelta(days=day)


def test_late_listings_find_their_place_in_time(spark, workdir):
    def page(day, entries, number=1, status=200):
        return ("kr", "Q", "GOLD", "I", number, at(day), status, json.dumps(entries))

    def run(pages, stored):
        league = spark.createDataFrame([(None, json.dumps(e), at(day), "", 200, "kr") for day, e in stored], raw_schema("puuid"))
        history = ST.update_standing_history(spark, league, spark.createDataFrame(pages, PAGES), workdir)
        rows = history.selectExpr("puuid", "queue_type", "league_points", "datediff(valid_from, '2026-07-01')", "datediff(valid_to, '2026-07-01')").collect()
        return sorted((tuple(r) for r in rows), key=str)

    # the same standing on days 0, 2 and 4; page 3 is behind the end of the ladder, and an error page counts for nothing
    stored = [(0, entry(10)), (0, entry(None, "b", None)), (0, {"status": "not found"})]
    pages = [page(2, [entry(10), {"tier": "GOLD"}]), page(4, [entry(10), entry(None, "b", None)]), page(4, [], 2), page(5, [entry(99)], 3), page(5, [entry(98)], 1, 500)]
    first = run(pages, stored)
    assert first == [("a", "Q", 10, 0, None), ("b", None, None, 0, None)]
    files = read_table(spark, workdir, "published").count()
    assert run(pages * 2, stored) == first and read_table(spark, workdir, "published").count() == files
    # on day 3 there are two listings, of which the one with more wins counts
    late = [page(3, [entry(50), entry(20, wins=2)]), page(4, [], 2)]
    assert run(late, stored) == [("a", "Q", 10, 0, 3), ("a", "Q", 10, 4, None), ("a", "Q", 20, 3, 4), ("b", None, None, 0, None)]
