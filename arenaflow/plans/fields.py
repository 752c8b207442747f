"""Declared document fields of the match-statistics workload.

These are the upstream API's field names; they must match the documents exactly (JSON keys
are case-sensitive), so they are stated here as plain text.
"""

from __future__ import annotations

from arenaflow.functions.columns import snake_case

# Scalar fields kept from each match participant (143), alphabetical by source name.
PARTICIPANT_SCALARS = """
allInPings assistMePings assists baronKills basicPings champExperience championId championName championTransform
champLevel commandPings consumablesPurchased damageDealtToBuildings damageDealtToEpicMonsters damageDealtToObjectives
damageDealtToTurrets damageSelfMitigated dangerPings deaths detectorWardsPlaced doubleKills dragonKills
eligibleForProgression enemyMissingPings enemyVisionPings firstBloodAssist firstBloodKill firstTowerAssist
firstTowerKill gameEndedInEarlySurrender gameEndedInSurrender getBackPings goldEarned goldSpent holdPings
individualPosition inhibitorKills inhibitorsLost inhibitorTakedowns item0 item1 item2 item3 item4 item5 item6
itemsPurchased killingSprees kills lane largestCriticalStrike largestKillingSpree largestMultiKill
longestTimeSpentLiving magicDamageDealt magicDamageDealtToChampions magicDamageTaken needVisionPings
neutralMinionsKilled nexusKills nexusLost nexusTakedowns objectivesStolen objectivesStolenAssists onMyWayPings
participantId pentaKills physicalDamageDealt physicalDamageDealtToChampions physicalDamageTaken placement
playerAugment1 playerAugment2 playerAugment3 playerAugment4 playerAugment5 playerAugment6 PlayerScore0 PlayerScore1
PlayerScore10 PlayerScore11 PlayerScore2 PlayerScore3 PlayerScore4 PlayerScore5 PlayerScore6 PlayerScore7 PlayerScore8
PlayerScore9 playerSubteamId profileIcon pushPings puuid quadraKills retreatPings riotIdGameName riotIdTagline role
roleBoundItem sightWardsBoughtInGame spell1Casts spell2Casts spell3Casts spell4Casts subteamPlacement summoner1Casts
summoner1Id summoner2Casts summoner2Id summonerId summonerLevel summonerName teamEarlySurrendered teamId teamPosition
timeCCingOthers timePlayed totalAllyJungleMinionsKilled totalDamageDealt totalDamageDealtToChampions
totalDamageShieldedOnTeammates totalDamageTaken totalEnemyJungleMinionsKilled totalHeal totalHealsOnTeammates
totalMinionsKilled totalTimeCCDealt totalTimeSpentDead totalUnitsHealed tripleKills trueDamageDealt
trueDamageDealtToChampions trueDamageTaken turretKills turretsLost turretTakedowns unrealKills visionClearedPings
visionScore visionWardsBoughtInGame wardsKilled wardsPlaced win
""".split()

# Participant scalars that are text.
PARTICIPANT_STRINGS = """
championName puuid riotIdGameName riotIdTagline summonerId summonerName role lane individualPosition teamPosition
""".split()

# Participant scalars that are flags.
PARTICIPANT_BOOLEANS = """
win eligibleForProgression firstBloodKill firstBloodAssist firstTowerKill firstTowerAssist
gameEndedInEarlySurrender gameEndedInSurrender teamEarlySurrendered
""".split()

# Participant scalars that are fractional scores.
PARTICIPANT_DOUBLES = [f"PlayerScore{i}" for i in range(12)]

# Participant objects kept as JSON text, with their column names.
PARTICIPANT_JSON_OBJECTS = {"perks": "perks_json", "missions": "missions_json", "PlayerBehavior": "player_behavior_json"}

# Participant fields used by the matchup jobs, in output order.
PARTICIPANT_CORE = """
participantId teamId puuid championId championName teamPosition win kills deaths assists goldEarned
totalDamageDealtToChampions totalMinionsKilled visionScore
""".split()

# End-of-game stats compared between the two laners.
MATCHUP_FINAL_STATS = """
kills deaths assists gold_earned total_damage_dealt_to_champions total_minions_killed vision_score
""".split()

# Match-level fields under ``info``, in output order.
MATCH_INFO_FIELDS = """
endOfGameResult gameCreation gameDuration gameEndTimestamp gameId gameMode gameName gameStartTimestamp gameType
gameVersion mapId platformId queueId tournamentCode
""".split()

MATCH_INFO_STRINGS = set("endOfGameResult gameMode gameName gameType gameVersion platformId tournamentCode".split())

# Fields of one participant in a timeline frame.
FRAME_FIELDS = """
currentGold goldPerSecond jungleMinionsKilled level minionsKilled timeEnemySpentControlled totalGold xp
""".split()

# Keys of a participant frame's championStats object.
CHAMPION_STATS = """
abilityHaste abilityPower armor armorPen armorPenPercent attackDamage attackSpeed bonusArmorPenPercent
bonusMagicPenPercent ccReduction cooldownReduction health healthMax healthRegen lifesteal magicPen magicPenPercent
magicResist movementSpeed omnivamp physicalVamp power powerMax powerRegen spellVamp
""".split()

# Keys of a participant frame's damageStats object.
DAMAGE_STATS = """
magicDamageDone magicDamageDoneToChampions magicDamageTaken physicalDamageDone physicalDamageDoneToChampions
physicalDamageTaken totalDamageDone totalDamageDoneToChampions totalDamageTaken trueDamageDone
trueDamageDoneToChampions trueDamageTaken
""".split()

# Snapshot stats taken from the nearest frame at each checkpoint.
SNAPSHOT_STATS = "total_gold xp level minions_killed jungle_minions_killed current_gold".split()

# Checkpoint minutes of the matchup snapshots and the largest accepted frame distance.
CHECKPOINT_MINUTES = (5, 10, 15, 20)
SNAPSHOT_TOLERANCE_MS = 120_000

# Map sides: team 100 is side A, team 200 side B.
SIDE_A_TEAM = 100
SIDE_B_TEAM = 200


def participant_type(field: str) -> str:
    """Declared Spark type of a participant scalar."""
    if field in PARTICIPANT_STRINGS:
        return "string"
    if field in PARTICIPANT_BOOLEANS:
        return "boolean"
    if field in PARTICIPANT_DOUBLES:
        return "double"
    return "bigint"


def info_type(field: str) -> str:
    return "string" if field in MATCH_INFO_STRINGS else "bigint"


def column_names(fields: list[str]) -> list[str]:
    """Snake-case column names, failing when two source names map to the same column."""
    names = [snake_case(f) for f in fields]
    seen: dict[str, str] = {}
    for field, name in zip(fields, names):
        if name in seen and seen[name] != field:
            raise ValueError(f"fields {seen[name]!r} and {field!r} both map to column {name!r}")
        seen[name] = field
    return names
