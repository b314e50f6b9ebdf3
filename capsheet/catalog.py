"""Every job by name, for the command line."""

from __future__ import annotations

from capsheet import streaming
from capsheet.plans import (callers, contracts, league, models, more_scores, reports, requests, roster, salaries, seasons,
                            service_tables, similar, stats, storage, visits)

JOBS = {
    "score_contracts": contracts.score_contracts,
    "analyze_contracts": contracts.analyze_contracts,
    "unscorable_contracts": contracts.unscorable_contracts,
    "season_coverage_report": contracts.season_coverage_report,
    "scaled_rating": contracts.scaled_rating,
    "salary_change_pct": contracts.salary_change_pct,
    "league_context": league.league_context,
    "cap_growth": league.cap_growth,
    "money_report": league.money_report,
    "first_salary": salaries.first_salary,
    "normalize_money": salaries.normalize_money,
    "salary_data_quality": salaries.salary_data_quality,
    "salary_percentiles_by_season": salaries.salary_percentiles_by_season,
    "approx_salary_quantiles": salaries.approx_salary_quantiles,
    "salary_in_2022_dollars": salaries.salary_in_2022_dollars,
    "season_payroll_gap": salaries.season_payroll_gap,
    "best_value_contracts": reports.best_value_contracts,
    "worst_contracts": reports.worst_contracts,
    "cap_share_leaders": reports.cap_share_leaders,
    "salary_outliers": reports.salary_outliers,
    "team_payroll_summary": reports.team_payroll_summary,
    "team_overpay_index": reports.team_overpay_index,
    "team_win_share_leaders": reports.team_win_share_leaders,
    "rating_distribution": reports.rating_distribution,
    "age_value_curve": reports.age_value_curve,
    "career_value_summary": reports.career_value_summary,
    "rating_trend": reports.rating_trend,
    "contract_history": reports.contract_history,
    "comparable_contracts": reports.comparable_contracts,
    "collapse_traded": stats.collapse_traded_rows,
    "stat_history": stats.stat_history,
    "scan_seasons": stats.scan_seasons,
    "traded_player_paths": stats.traded_player_paths,
    "team_rosters": stats.team_rosters,
    "name_spelling_conflicts": stats.name_spelling_conflicts,
    "peak_season": stats.peak_season,
    "ingest_rosters": storage.ingest_rosters,
    "season_roster": storage.season_roster,
    "search_players": roster.search_players,
    "suggest_players": roster.suggest_players,
    "search_match_rate": roster.search_match_rate,
    "roster_stats_reconciliation": roster.roster_stats_reconciliation,
    "playoff_performance": seasons.playoff_performance,
    "partial_season_scores": seasons.partial_season_scores,
    "served_answer_audit": requests.served_answer_audit,
    "score_requests": requests.score_requests,
    "request_outcomes_daily": requests.request_outcomes_daily,
    "request_stat_rows": requests.request_stat_rows,
    "normalize_seasons": requests.normalize_seasons,
    "season_demand": requests.season_demand,
    "most_requested_players": requests.most_requested_players,
    "approx_daily_clients": requests.approx_daily_clients,
    "approx_top_players": requests.approx_top_players,
    "client_sessions": requests.client_sessions,
    "late_arrivals": requests.late_arrivals,
    "request_latency_by_route": requests.request_latency_by_route,
    "players_viewed_together": visits.players_viewed_together,
    "open_visits_by_minute": visits.open_visits_by_minute,
    "searches_before_lookups": visits.searches_before_lookups,
    "score_salary_lines": more_scores.score_salary_lines,
    "scores_without_league_totals": more_scores.scores_without_league_totals,
    "repaired_requests": more_scores.repaired_requests,
    "publish_service_tables": service_tables.publish_service_tables,
    "ingest_league_files": service_tables.ingest_league_files,
    "approx_active_callers": callers.approx_active_callers,
    "similar_stat_lines": similar.similar_stat_lines,
    "publish_scored_contracts": storage.publish_scored_contracts,
    "refresh_season_tables": storage.refresh_season_tables,
    "scan_tables": storage.scan_tables_summary,
    "deduplicate_requests": streaming.deduplicate_requests,
    "request_volume_windows": streaming.request_volume_windows,
    "trending_players_hourly": streaming.trending_players_hourly,
    "rate_limit_audit": streaming.rate_limit_audit,
    "score_request_stream": streaming.score_request_stream,
    "expected_win_shares_model": models.expected_win_shares_model,
    "imputed_win_share_scores": models.imputed_win_share_scores,
    "fair_salary_model": models.fair_salary_model,
    "overpay_risk_model": models.overpay_risk_model,
    "player_archetypes": models.player_archetypes,
}
