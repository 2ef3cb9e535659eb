-- The lists of a skill record that name capabilities, and the weight of the link that each gives.
SELECT *
FROM (VALUES
    ('solvesApplicationTasks', 1.00),
    ('associatedToApplicationDomains', 0.80),
    ('architecturalPatterns', 0.70),
    ('implementsPatterns', 0.70),
    ('conceptualAspects', 0.60),
    ('technicalDomains', 0.50),
    ('impliesKnowingConcepts', 0.40)
) lists(field_name, weight)
