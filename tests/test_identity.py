"""Team identities across renames.  All leagues, teams and players are made up."""

from collections import Counter

from pennant.operators.identity import team_identity
from pennant.plans import season


def ids(spark, rosters):
    """Identities from {(league, season): {team: players}}."""
    teams = [(lg, s, t) for (lg, s), r in rosters.items() for t in r]
    players = [(lg, s, t, p) for (lg, s), r in rosters.items() for t, ps in r.items() for p in ps]
    out = team_identity(spark.createDataFrame(teams * 2, "league string, season int, team string"),
                        spark.createDataFrame(players * 2 + [(*teams[0], None)], "league string, season int, team string, player_id string"))
    return {(r.league, r.season, r.team): (r.team_id, r.prev_team, r.renamed) for r in out.collect()}


def test_renames_ties_gaps_and_strangers(spark):
    rosters = {
        ("A", 2020): {"Foxes": "abcd", "Bears": "efgh", "Owls": "ijkl", "Elks": "mn", "Cats": "uv"},
        # Wolves are the Foxes; Hawks and Doves share the Owls' players evenly; Elks keep their name with new players; Cats left.
        ("A", 2022): {"Wolves": "abcx", "Bears": "efgh", "Hawks": "ij", "Doves": "kl", "Elks": "yz", "Newts": "qr"},
        ("A", 2023): {"Lions": "abx", "Bears": "e", "Cats": "uv"},
        ("B", 2022): {"Wolves": "ab"},
    }
    got = ids(spark, rosters)
    assert got == {
        ("A", 2020, "Foxes"): ("A|2020|Foxes", None, False),
        ("A", 2020, "Bears"): ("A|2020|Bears", None, False),
        ("A", 2020, "Owls"): ("A|2020|Owls", None, False),
        ("A", 2020, "Elks"): ("A|2020|Elks", None, False),
        ("A", 2020, "Cats"): ("A|2020|Cats", None, False),
        ("A", 2022, "Wolves"): ("A|2020|Foxes", "Foxes", True),
        ("A", 2022, "Bears"): ("A|2020|Bears", "Bears", False),
        ("A", 2022, "Hawks"): ("A|2022|Hawks", None, False),
        ("A", 2022, "Doves"): ("A|2022|Doves", None, False),
        ("A", 2022, "Elks"): ("A|2020|Elks", "Elks", False),
        ("A", 2022, "Newts"): ("A|2022|Newts", None, False),
        ("A", 2023, "Lions"): ("A|2020|Foxes", "Wolves", True),
        ("A", 2023, "Bears"): ("A|2020|Bears", "Bears", False),
        ("A", 2023, "Cats"): ("A|2023|Cats", None, False),  # not there in the season before
        ("B", 2022, "Wolves"): ("B|2022|Wolves", None, False),
    }
    # Later seasons never change earlier ids.
    earlier = ids(spark, {k: v for k, v in rosters.items() if k[1] < 2023})
    assert earlier == {k: v for k, v in got.items() if k[1] < 2023}


def test_best_match_must_be_mutual(spark):
    # New shares 2 players with Old1 and 3 with Old2, but Old2 shares 4 with Other: only Other goes on.
    got = ids(spark, {("A", 1): {"Old1": "ab", "Old2": "cdefghi"}, ("A", 2): {"New": "abcde", "Other": "fghi"}})
    assert got["A", 2, "Other"][1] == "Old2" and got["A", 2, "New"][1] is None


def test_stored_tables(spark, sf001):
    rows = season.team_identity(spark, sf001).collect()
    assert max(Counter((r.league, r.season, r.team_id) for r in rows).values()) == 1
    assert max(Counter((r.league, r.season, r.team) for r in rows).values()) == 1
    assert any(r.renamed for r in rows)
    assert all(r.renamed == (r.prev_team not in (None, r.team)) for r in rows)
