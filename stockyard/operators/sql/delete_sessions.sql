WITH RECURSIVE ev AS (
  SELECT user_id, event, received_at,
         CASE WHEN input IS NULL THEN NULL
              ELSE regexp_replace(input, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') END AS txt,
         row_number() OVER (PARTITION BY user_id ORDER BY received_at, event_id) AS rn
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS first_copy
        FROM draft_events WHERE session_type = 'add_product') d
  WHERE first_copy = 1),
f AS (
  SELECT user_id, 0::BIGINT AS i, 'init' AS st, NULL::VARCHAR AS prev, NULL::VARCHAR AS sku, NULL::VARCHAR AS name,
         NULL::VARCHAR AS cat, NULL::DECIMAL(10,2) AS price, NULL::INTEGER AS stock, NULL::VARCHAR AS descr,
         []::VARCHAR[] AS specs, []::VARCHAR[] AS imgs, NULL::TIMESTAMPTZ AS upd, false AS changed
  FROM (SELECT DISTINCT user_id FROM ev) u
  UNION ALL
  SELECT user_id, i,
         CASE WHEN ok THEN n_st ELSE st END, CASE WHEN ok THEN n_prev ELSE prev END,
         CASE WHEN ok THEN n_sku ELSE sku END, CASE WHEN ok THEN n_name ELSE name END,
         CASE WHEN ok THEN n_cat ELSE cat END, CASE WHEN ok THEN n_price ELSE price END,
         CASE WHEN ok THEN n_stock ELSE stock END, CASE WHEN ok THEN n_descr ELSE descr END,
         CASE WHEN ok THEN n_specs ELSE specs END, CASE WHEN ok THEN n_imgs ELSE imgs END,
         CASE WHEN ok THEN received_at ELSE upd END, changed OR ok
  FROM (
    SELECT c.*,
      CASE c.event
        WHEN 'start' THEN c_st = 'init'
        WHEN 'next' THEN c.txt IS NOT NULL AND CASE
            WHEN c_st IN ('sku', 'name', 'category') THEN c.txt <> ''
            WHEN c_st = 'price' THEN regexp_full_match(c.txt, '[0-9]+(\.[0-9]+)?')
                                     AND TRY_CAST(c.txt AS DECIMAL(10,2)) IS NOT NULL
            WHEN c_st = 'stock' THEN regexp_full_match(c.txt, '[0-9]+') AND TRY_CAST(c.txt AS INTEGER) IS NOT NULL
            WHEN c_st IN ('description', 'specs') THEN true
            WHEN c_st = 'images' THEN len(c_imgs) < 5
            ELSE false END
        WHEN 'skip' THEN c_st IN ('description', 'specs', 'images')
        WHEN 'done' THEN c_st IN ('specs', 'images')
        WHEN 'confirm' THEN c_st = 'confirm'
        WHEN 'reject' THEN c_st = 'confirm'
        WHEN 'cancel' THEN true
        WHEN 'restart' THEN true
        WHEN 'pause' THEN true
        WHEN 'resume' THEN c_st = 'paused' AND c_prev IS NOT NULL
        ELSE false END AS ok,
      CASE c.event
        WHEN 'start' THEN 'sku'
        WHEN 'next' THEN CASE c_st WHEN 'sku' THEN 'name' WHEN 'name' THEN 'category' WHEN 'category' THEN 'price'
                                   WHEN 'price' THEN 'stock' WHEN 'stock' THEN 'description'
                                   WHEN 'description' THEN 'specs' ELSE c_st END
        WHEN 'skip' THEN CASE c_st WHEN 'description' THEN 'specs' WHEN 'specs' THEN 'images' ELSE 'confirm' END
        WHEN 'done' THEN CASE c_st WHEN 'specs' THEN 'images' ELSE 'confirm' END
        WHEN 'confirm' THEN 'completed'
        WHEN 'reject' THEN 'cancelled'
        WHEN 'cancel' THEN 'cancelled'
        WHEN 'restart' THEN 'sku'
        WHEN 'pause' THEN 'paused'
        WHEN 'resume' THEN c_prev END AS n_st,
      CASE c.event WHEN 'pause' THEN CASE WHEN c_st = 'paused' THEN c_prev ELSE c_st END WHEN 'resume' THEN NULL WHEN 'restart' THEN NULL ELSE c_prev END AS n_prev,
      CASE WHEN c.event = 'restart' THEN NULL WHEN c.event = 'next' AND c_st = 'sku' THEN c.txt ELSE c_sku END AS n_sku,
      CASE WHEN c.event = 'restart' THEN NULL WHEN c.event = 'next' AND c_st = 'name' THEN c.txt ELSE c_name END AS n_name,
      CASE WHEN c.event = 'restart' THEN NULL WHEN c.event = 'next' AND c_st = 'category' THEN c.txt ELSE c_cat END AS n_cat,
      CASE WHEN c.event = 'restart' THEN NULL
           WHEN c.event = 'next' AND c_st = 'price' THEN TRY_CAST(c.txt AS DECIMAL(10,2)) ELSE c_price END AS n_price,
      CASE WHEN c.event = 'restart' THEN NULL
           WHEN c.event = 'next' AND c_st = 'stock' THEN TRY_CAST(c.txt AS INTEGER) ELSE c_stock END AS n_stock,
      CASE WHEN c.event = 'restart' THEN NULL
           WHEN c.event = 'next' AND c_st = 'description' THEN c.txt ELSE c_descr END AS n_descr,
      CASE WHEN c.event = 'restart' THEN []::VARCHAR[]
           WHEN c.event = 'next' AND c_st = 'specs' THEN list_append(c_specs, c.txt) ELSE c_specs END AS n_specs,
      CASE WHEN c.event = 'restart' THEN []::VARCHAR[]
           WHEN c.event = 'next' AND c_st = 'images' THEN list_append(c_imgs, c.txt) ELSE c_imgs END AS n_imgs
    FROM (
      SELECT r.*,
        CASE WHEN r.fresh THEN 'init' ELSE r.st END AS c_st,
        CASE WHEN r.fresh THEN NULL ELSE r.prev END AS c_prev,
        CASE WHEN r.fresh THEN NULL ELSE r.sku END AS c_sku,
        CASE WHEN r.fresh THEN NULL ELSE r.name END AS c_name,
        CASE WHEN r.fresh THEN NULL ELSE r.cat END AS c_cat,
        CASE WHEN r.fresh THEN NULL ELSE r.price END AS c_price,
        CASE WHEN r.fresh THEN NULL ELSE r.stock END AS c_stock,
        CASE WHEN r.fresh THEN NULL ELSE r.descr END AS c_descr,
        CASE WHEN r.fresh THEN []::VARCHAR[] ELSE r.specs END AS c_specs,
        CASE WHEN r.fresh THEN []::VARCHAR[] ELSE r.imgs END AS c_imgs
      FROM (
        SELECT f.user_id, f.i + 1 AS i, f.st, f.prev, f.sku, f.name, f.cat, f.price, f.stock, f.descr, f.specs,
               f.imgs, f.upd, f.changed, ev.event, ev.txt, ev.received_at,
               (f.st IN ('completed', 'cancelled') AND ev.event = 'start')
                 OR (f.upd IS NOT NULL AND ev.received_at - f.upd >= INTERVAL 24 HOUR) AS fresh
        FROM f JOIN ev ON ev.user_id = f.user_id AND ev.rn = f.i + 1) r) c) x),
last AS (
  SELECT f.* FROM f JOIN (SELECT user_id, max(rn) AS n FROM ev GROUP BY user_id) m
    ON m.user_id = f.user_id AND m.n = f.i
  WHERE f.changed),
states AS (
  SELECT user_id, 'add_product' AS session_type, st AS fsm_state, sku, name, cat AS category, price, stock,
         descr AS description, specs, imgs AS image_file_ids, timezone('UTC', upd) AS updated_at,
         timezone('UTC', upd) + INTERVAL 24 HOUR AS expires_at
  FROM last),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn1 FROM draft_events) t
  WHERE rn1 = 1),
s AS (
  SELECT user_id, session_type,
         arg_max(chat_id, (received_at, event_id)) AS chat_id,
         timezone('UTC', min(received_at)) AS created_at,
         timezone('UTC', max(received_at)) AS updated_at,
         timezone('UTC', max(received_at)) + INTERVAL 24 HOUR AS expires_at
  FROM w GROUP BY user_id, session_type)
SELECT s.* FROM s
WHERE NOT EXISTS (SELECT 1 FROM states d WHERE d.user_id = s.user_id AND d.session_type = s.session_type
                  AND d.fsm_state IN ('completed', 'cancelled'))
