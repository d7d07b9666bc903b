with ranked as (
    select *, rank() over (partition by run_id order by score) + (count(*) over (partition by run_id, score) - 1) / 2
        as mid_rank
    from ({{presence_cases}})
), counted as (
    select run_id,
        count(*) filter (positive and score > 0.5) as tp, count(*) filter (not positive and score > 0.5) as fp,
        count(*) filter (positive and score <= 0.5) as fn, count(*) filter (not positive and score <= 0.5) as tn,
        avg(-ln(least(greatest(if(positive, score, 1 - score), 1e-15), 1))) as log_loss,
        sum(mid_rank) filter (positive) as rank_sum
    from ranked group by all
)
select run_id, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) as accuracy,
    tp / greatest(tp + fp, 1) as precision, tp / greatest(tp + fn, 1) as recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) as f1, log_loss,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) as roc_auc
from counted
