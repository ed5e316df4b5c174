"""Planning reports on schedules, venues, teams and spending."""
