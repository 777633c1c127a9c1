-- Reconciliation, event by event. Needs `payments` and WITH RECURSIVE.
turns AS (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts, side, seq) AS turn,
           ts + if(side = 'pay', 5, 3) AS deadline
    FROM payment_events
),
walk AS (
    SELECT tx_id, turn, side, false AS fired, false AS matches, [deadline] AS deadlines
    FROM turns WHERE turn = 1
    UNION ALL
    SELECT next.tx_id, next.turn, next.side,
           coalesce(list_min(walk.deadlines) < next.ts, false) AS has_fired,
           NOT walk.matches AND NOT has_fired AND walk.side <> next.side AS is_match,
           list_filter(walk.deadlines, lambda due: due >= next.ts)
               || if(is_match, [], [next.deadline])
    FROM walk JOIN turns AS next ON next.tx_id = walk.tx_id AND next.turn = walk.turn + 1
),
verdicts AS (
    SELECT tx_id,
           CASE WHEN lead(matches) OVER ordered THEN 'matched'
                WHEN NOT lead(fired) OVER ordered THEN 'superseded'
                ELSE 'unmatched_' || side END AS status,
           if(status = 'matched', lead(seq) OVER ordered, NULL) AS other_seq,
           if(side = 'pay', seq, other_seq) AS pay_seq,
           if(side = 'pay', other_seq, seq) AS receipt_seq
    FROM walk JOIN turns USING (tx_id, turn, side)
    WINDOW ordered AS (PARTITION BY tx_id ORDER BY turn)
    QUALIFY NOT matches
),
outcomes AS (
    SELECT status, verdicts.tx_id, pay_seq, pays.user_id, pays.ts AS pay_ts,
           receipt_seq, receipts.channel, receipts.ts AS receipt_ts
    FROM verdicts
    LEFT JOIN pays ON pays.seq = pay_seq
    LEFT JOIN receipts ON receipts.seq = receipt_seq
)
