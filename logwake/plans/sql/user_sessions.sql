SELECT * FROM @visits
