-- Each move under the rule that its player is named after.
SELECT * EXCLUDE (chances), chances[player] AS p_cooperate,
       p_cooperate <> (action = 'D')::INT AS conforms
FROM rule_chances
