"""Every query that has reference SQL must return the same rows as DuckDB running it.

Checked on the small ``odd`` tables (nulls, repeated rows and keys) and on sf0.001.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_root, duck_for
from pitchgraph.plans import careers, club_groups, clubs, gaps, graph, graph_faults, graph_sql, leagues, players

CASES = [
    ("typed_player_rows", players.typed_player_rows, players.TYPED_PLAYER_ROWS_SQL),
    ("player_bands", players.player_bands, players.PLAYER_BANDS_SQL),
    ("players_without_club", players.players_without_club, players.PLAYERS_WITHOUT_CLUB_SQL),
    ("impute_player_value", players.impute_player_value, players.IMPUTE_PLAYER_VALUE_SQL),
    ("fill_keeper_stats", players.fill_keeper_stats, players.FILL_KEEPER_STATS_SQL),
    ("complete_panel_players", players.complete_panel_players, players.COMPLETE_PANEL_PLAYERS_SQL),
    ("stratified_player_sample", players.stratified_player_sample, players.STRATIFIED_PLAYER_SAMPLE_SQL),
    ("sample_player_histories", players.sample_player_histories, players.SAMPLE_PLAYER_HISTORIES_SQL),
    ("player_version_coverage", players.player_version_coverage, players.PLAYER_VERSION_COVERAGE_SQL),
    ("league_id_conflicts", players.league_id_conflicts, players.LEAGUE_ID_CONFLICTS_SQL),
    ("small_leagues", players.small_leagues, players.SMALL_LEAGUES_SQL),
    ("numeric_summary", players.numeric_summary, players.NUMERIC_SUMMARY_SQL),
    ("overall_density", players.overall_density, players.OVERALL_DENSITY_SQL),
    ("value_box_stats", players.value_box_stats, players.VALUE_BOX_STATS_SQL),
    ("crosswalk_league_ids", clubs.crosswalk_league_ids, clubs.CROSSWALK_LEAGUE_IDS_SQL),
    ("club_prestige_backfill", clubs.club_prestige_backfill, clubs.CLUB_PRESTIGE_BACKFILL_SQL),
    ("impute_club_finances", clubs.impute_club_finances, clubs.IMPUTE_CLUB_FINANCES_SQL),
    ("league_season_ratings", clubs.league_season_ratings, clubs.LEAGUE_SEASON_RATINGS_SQL),
    ("league_prestige_index", clubs.league_prestige_index, clubs.LEAGUE_PRESTIGE_INDEX_SQL),
    ("entity_keys", clubs.entity_keys, clubs.ENTITY_KEYS_SQL),
    ("rivalry_edges", clubs.rivalry_edges, clubs.RIVALRY_EDGES_SQL),
    ("club_key_coverage", clubs.club_key_coverage, clubs.CLUB_KEY_COVERAGE_SQL),
    ("league_crosswalk_template", clubs.league_crosswalk_template, clubs.LEAGUE_CROSSWALK_TEMPLATE_SQL),
    ("table_counts", clubs.table_counts, clubs.TABLE_COUNTS_SQL),
    ("league_strength_over_versions", clubs.league_strength_over_versions, clubs.LEAGUE_STRENGTH_OVER_VERSIONS_SQL),
    ("load_graph_ntriples", graph.load_graph_ntriples, graph_sql.LOAD_GRAPH_NTRIPLES_SQL),
    ("graph_class_counts", graph.graph_class_counts, graph_sql.GRAPH_CLASS_COUNTS_SQL),
    ("graph_terms", graph.graph_terms, graph_sql.GRAPH_TERMS_SQL),
    ("node_index", graph.node_index, graph_sql.NODE_INDEX_SQL),
    ("node_edges", graph.node_edges, graph_sql.NODE_EDGES_SQL),
    ("player_facts", graph.player_facts, graph_sql.PLAYER_FACTS_SQL),
    ("players_without_club_edge", graph.players_without_club_edge, graph_sql.PLAYERS_WITHOUT_CLUB_EDGE_SQL),
    ("invalid_edge_targets", graph.invalid_edge_targets, graph_sql.INVALID_EDGE_TARGETS_SQL),
    ("isolated_nodes", graph.isolated_nodes, graph_sql.ISOLATED_NODES_SQL),
    ("validate_graph", graph.validate_graph, graph_sql.VALIDATE_GRAPH_SQL),
    ("entity_triple_degree", graph.entity_triple_degree, graph_sql.ENTITY_TRIPLE_DEGREE_SQL),
    ("random_node_split", graph.random_node_split, graph_sql.RANDOM_NODE_SPLIT_SQL),
    ("split_subgraph", graph.split_subgraph, graph_sql.SPLIT_SUBGRAPH_SQL),
    ("player_group_split", graph.player_group_split, graph_sql.PLAYER_GROUP_SPLIT_SQL),
    ("split_report", graph.split_report, graph_sql.SPLIT_REPORT_SQL),
    ("triple_split_by_player", graph.triple_split_by_player, graph_sql.TRIPLE_SPLIT_BY_PLAYER_SQL),
    ("encode_triples", graph.encode_triples, graph_sql.ENCODE_TRIPLES_SQL),
    ("player_attribute_table", graph.player_attribute_table, graph_sql.PLAYER_ATTRIBUTE_TABLE_SQL),
    ("work_rate_parts", graph.work_rate_parts, graph_sql.WORK_RATE_PARTS_SQL),
    ("category_codes", graph.category_codes, graph_sql.CATEGORY_CODES_SQL),
    ("iri_parts", graph.iri_parts, graph_sql.IRI_PARTS_SQL),
    ("gcn_propagation_step", graph.gcn_propagation_step, graph_sql.GCN_PROPAGATION_STEP_SQL),
    ("ontology_triples", graph.ontology_triples, graph_sql.ONTOLOGY_TRIPLES_SQL),
    ("graph_with_ontology", graph.graph_with_ontology, graph_sql.GRAPH_WITH_ONTOLOGY_SQL),
    ("player_transfers", careers.player_transfers, careers.PLAYER_TRANSFERS_SQL),
    ("players_without_join_date", careers.players_without_join_date, careers.PLAYERS_WITHOUT_JOIN_DATE_SQL),
    ("player_league_lookup", careers.player_league_lookup, careers.PLAYER_LEAGUE_LOOKUP_SQL),
    ("club_rivalry_components", club_groups.club_rivalry_components, club_groups.CLUB_RIVALRY_COMPONENTS_SQL),
    ("fill_club_prestige", club_groups.fill_club_prestige, club_groups.FILL_CLUB_PRESTIGE_SQL),
    ("check_graph_against_ontology", graph_faults.check_graph_against_ontology, graph_faults.CHECK_GRAPH_AGAINST_ONTOLOGY_SQL),
    ("unseen_entity_report", graph_faults.unseen_entity_report, graph_faults.UNSEEN_ENTITY_REPORT_SQL),
    ("infer_graph_facts", graph_faults.infer_graph_facts, graph_faults.INFER_GRAPH_FACTS_SQL),
    ("tell_apart_leagues", leagues.tell_apart_leagues, leagues.TELL_APART_LEAGUES_SQL),
    ("loan_links", careers.loan_links, careers.LOAN_LINKS_SQL),
    ("seasons_with_gaps", gaps.seasons_with_gaps, gaps.SEASONS_WITH_GAPS_SQL),
]

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = f"{data_root()}/{request.param}"
    return path, duck_for(path)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, query, sql):
    path, con = folder
    expected = con.execute(sql).df()
    assert_same_rows(query(spark, path), expected)
