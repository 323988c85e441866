-- The week's and the season's report of the feed rows in table $1.
${rows($1)},
week_promos AS (FROM placed WHERE ${in_week}),
season_promos AS (FROM placed WHERE ${in_season}),
week_report AS (${report(week_promos)}),
season_report AS (${report(season_promos)})
