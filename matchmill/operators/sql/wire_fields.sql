-- The wire schemas, one row per field: its allowed types, minimum, maximum length and whether it is required.
SELECT event_type, parent, name, types, minimum, max_length, required
FROM (VALUES
    (['init', 'in-app-purchase', 'match'], [''], 'event-type', ['string'], NULL, 100, true),
    (['init', 'in-app-purchase', 'match'], [''], 'time', ['integer'], 0, NULL, true),
    (['init', 'in-app-purchase'], [''], 'user-id', ['string', 'integer'], 0, 50, true),
    (['init'], [''], 'country', ['string'], NULL, 100, true),
    (['init'], [''], 'platform', ['string'], NULL, 100, true),
    (['in-app-purchase'], [''], 'purchase_value', ['integer', 'number'], 0, NULL, true),
    (['in-app-purchase'], [''], 'product-id', ['string'], NULL, 100, true),
    (['match'], [''], 'user-a', ['string'], NULL, 50, true),
    (['match'], [''], 'user-b', ['string'], NULL, 50, true),
    (['match'], [''], 'winner', ['string'], NULL, 50, true),
    (['match'], [''], 'game-tier', ['integer'], 5, NULL, true),
    (['match'], [''], 'duration', ['integer'], 0, NULL, true),
    (['match'], [''], 'user-a-postmatch-info', ['object'], NULL, NULL, true),
    (['match'], [''], 'user-b-postmatch-info', ['object'], NULL, NULL, false),
    (['match'], ['/user-a-postmatch-info', '/user-b-postmatch-info'], 'coin-balance-after-match',
        ['integer'], 0, NULL, true),
    (['match'], ['/user-a-postmatch-info', '/user-b-postmatch-info'], 'level-after-match', ['integer'], 0, NULL, true),
    (['match'], ['/user-a-postmatch-info', '/user-b-postmatch-info'], 'device', ['string'], NULL, 200, true),
    (['match'], ['/user-a-postmatch-info', '/user-b-postmatch-info'], 'platform', ['string'], NULL, 10, true)
) AS listed(event_types, parents, name, types, minimum, max_length, required),
    unnest(event_types) AS each_type(event_type),
    unnest(parents) AS each_parent(parent)
