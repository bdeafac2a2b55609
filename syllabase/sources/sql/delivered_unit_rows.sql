-- Every unit row with its discipline parsed.
SELECT fak_id, fak_title, wp_list, fetched_at, d, @integer(d.id) AS wp_id,
    @text(d.title) AS wp_title, @text(d.discipline_code) AS discipline_code,
    list_transform(@array(d.editors), lambda e: {
        'id': @integer(e.id), 'username': @text(e.username), 'first_name': @text(e.first_name),
        'last_name': @text(e.last_name), 'email': @text(e.email),
        'isu_number': @text(e.isu_number)}) AS editors
FROM (SELECT *, @json(wp_list) AS d FROM unit_listings)
