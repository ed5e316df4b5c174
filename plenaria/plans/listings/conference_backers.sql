SELECT conference_id, coalesce(sponsor, funder) AS backer FROM conferences
