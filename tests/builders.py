"""Small match, timeline and player documents built for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from arenaflow.sources.store import raw_schema

POSITIONS = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]
T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def participant(pid, team, champ, position, win, **extra):
    p = {
        "participantId": pid,
        "teamId": team,
        "puuid": f"p-{pid}",
        "championId": champ,
        "championName": f"Champ{champ}",
        "teamPosition": position,
        "win": win,
        "kills": pid,
        "deaths": 1,
        "assists": 2,
        "goldEarned": 1000 * pid,
        "totalDamageDealtToChampions": 10 * pid,
        "totalMinionsKilled": 5 * pid,
        "visionScore": pid,
        "challenges": {"kda": 2.5, "soloKills": 1, "legendaryItemUsed": [1, 2]},
    }
    p.update(extra)
    return p


def match(match_id, players=10, version="16.14.697.5185", champ_base=0, bans=True, **info):
    parts = []
    for i in range(players):
        team = 100 if i < players // 2 else 200
        parts.append(participant(i + 1, team, champ_base + i + 1, POSITIONS[i % 5], team == 100))
    teams = []
    for team in (100, 200):
        teams.append(
            {
                "teamId": team,
                "win": team == 100,
                "bans": [{"championId": 900 + k, "pickTurn": k + (0 if team == 100 else 5)} for k in range(1, 6)]
                if bans
                else [],
                "objectives": {"baron": {"first": team == 100, "kills": 1}, "riftHerald": {"first": False, "kills": 0}},
            }
        )
    body = {
        "gameCreation": 1_784_000_000_000,
        "gameDuration": 1800,
        "gameEndTimestamp": 1_784_001_800_000,
        "gameId": 1,
        "gameMode": "CLASSIC",
        "gameVersion": version,
        "queueId": 420,
        "participants": parts,
        "teams": teams,
    }
    body.update(info)
    return {"metadata": {"matchId": match_id, "dataVersion": "2"}, "info": body}


def timeline(match_id, frame_times, players=10, gold=lambda t, p: 500 + t // 100 + p):
    frames = []
    for t in frame_times:
        pf = {
            str(p): {
                "participantId": p,
                "totalGold": gold(t, p),
                "currentGold": 10,
                "xp": t // 1000,
                "level": 1 + t // 300000,
                "minionsKilled": t // 60000,
                "jungleMinionsKilled": 0,
                "goldPerSecond": 0,
                "timeEnemySpentControlled": 0,
                "position": {"x": 100 * p, "y": 200},
                "championStats": {"armor": 10, "ccReduction": 1},
                "damageStats": {"totalDamageDone": 5},
            }
            for p in range(1, players + 1)
        }
        events = [{"timestamp": t, "type": "ITEM_PURCHASED", "participantId": 1, "itemId": 1001}]
        frames.append({"timestamp": t, "participantFrames": pf, "events": events})
    return {"metadata": {"matchId": match_id}, "info": {"frameInterval": 60000, "frames": frames}}


def raw_rows(docs, key, minutes_apart=0):
    rows = []
    for i, d in enumerate(docs):
        text = d if isinstance(d, str) else json.dumps(d)
        k = None
        if not isinstance(d, str):
            k = d.get("metadata", {}).get("matchId") if key == "match_id" else d.get("puuid")
        rows.append((k, text, T0 + dt.timedelta(minutes=i * minutes_apart), "/test", 200, "kr"))
    return rows


def raw_df(spark, docs, key="match_id", minutes_apart=0):
    return spark.createDataFrame(raw_rows(docs, key, minutes_apart), raw_schema(key))
