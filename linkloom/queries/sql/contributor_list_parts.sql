-- uses: nest_contributors
SELECT uuid_rda, skipped // 100 + 1 AS part, iscontributor[skipped + 1:skipped + 100] AS iscontributor
FROM (SELECT *, unnest(range(0, len(iscontributor), 100)) AS skipped FROM nest_contributors)
